WITH m AS (
  SELECT message_id, reply_to, list_id, archived_at, sent_at, body,
         CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month,
         translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address,
         coalesce(reply_to <> 'null', false) AS is_reply
  FROM mail_archive),
pairs AS (
  SELECT r.message_id, p.message_id AS parent_id, r.address AS replier, p.address AS author,
         r.month, CASE WHEN regexp_full_match(r.sent_at, '\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}') AND try_strptime(r.sent_at, '%Y-%m-%d-%H:%M:%S') IS NOT NULL THEN epoch(try_strptime(r.sent_at, '%Y-%m-%d-%H:%M:%S'))::BIGINT END - CASE WHEN regexp_full_match(p.sent_at, '\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}') AND try_strptime(p.sent_at, '%Y-%m-%d-%H:%M:%S') IS NOT NULL THEN epoch(try_strptime(p.sent_at, '%Y-%m-%d-%H:%M:%S'))::BIGINT END AS latency_s
  FROM m AS r JOIN m AS p ON r.reply_to = p.message_id
  WHERE r.is_reply)
SELECT message_id, parent_id, replier, author, latency_s FROM pairs
