WITH m AS (
  SELECT message_id, reply_to, list_id, archived_at, sent_at, body,
         CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month,
         translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address,
         coalesce(reply_to <> 'null', false) AS is_reply
  FROM mail_archive),
counts AS (SELECT month, address, count(*) AS n_mails FROM m WHERE month IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY n_mails DESC) AS rank FROM counts)
SELECT month, CAST(rank AS INTEGER) AS rank, address, n_mails FROM ranked WHERE rank <= 10
