WITH m AS (
  SELECT message_id, reply_to, list_id, archived_at, sent_at, body,
         CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month,
         translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address,
         coalesce(reply_to <> 'null', false) AS is_reply
  FROM mail_archive),
per AS (SELECT address, list_id, count(*) AS n FROM m GROUP BY 1, 2)
SELECT address, count(*) AS n_lists, list_sort(list(list_id)) AS list_ids, CAST(sum(n) AS BIGINT) AS n_mails
FROM per GROUP BY address HAVING count(*) >= 2
