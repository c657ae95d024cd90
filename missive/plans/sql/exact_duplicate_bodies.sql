WITH t AS (
  SELECT message_id, coalesce(split_part(regexp_replace(regexp_replace(body, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '>', 1), '') AS own_text, translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address
  FROM mail_archive WHERE body IS NOT NULL)
SELECT own_text, count(DISTINCT message_id) AS n_messages, count(DISTINCT address) AS n_senders
FROM t WHERE own_text <> '' GROUP BY own_text HAVING count(DISTINCT message_id) >= 2
