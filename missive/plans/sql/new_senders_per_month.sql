WITH m AS (
  SELECT message_id, reply_to, list_id, archived_at, sent_at, body,
         CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month,
         translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address,
         coalesce(reply_to <> 'null', false) AS is_reply
  FROM mail_archive),
firsts AS (SELECT address, strftime(min(archived_at), '%Y-%m') AS month FROM m GROUP BY address),
newc AS (SELECT month, count(*) AS n_new FROM firsts GROUP BY month),
act AS (SELECT strftime(archived_at, '%Y-%m') AS month, count(DISTINCT address) AS n_active FROM m GROUP BY 1)
SELECT newc.month, n_new, n_active FROM newc JOIN act USING (month)
