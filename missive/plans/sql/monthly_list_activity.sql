WITH m AS (
  SELECT message_id, reply_to, list_id, archived_at, sent_at, body,
         CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month,
         translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address,
         coalesce(reply_to <> 'null', false) AS is_reply
  FROM mail_archive),
stats AS (SELECT list_id, month, count(*) AS n_mails, count(DISTINCT address) AS n_senders,
                 count(*) FILTER (WHERE NOT is_reply) AS n_starts, count(*) FILTER (WHERE is_reply) AS n_replies
          FROM m GROUP BY list_id, month)
SELECT s.list_id, l.list_name, s.month, s.n_mails, s.n_senders, s.n_starts, s.n_replies
FROM stats s LEFT JOIN mailing_lists l ON s.list_id = l.list_id
