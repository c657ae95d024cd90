WITH m AS (
  SELECT message_id, reply_to, list_id, archived_at, sent_at, body,
         CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month,
         translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address,
         coalesce(reply_to <> 'null', false) AS is_reply
  FROM mail_archive),
r AS (SELECT * FROM m WHERE is_reply)
SELECT c.address AS replier, p.address AS author, count(*) AS n_replies
FROM r AS c JOIN r AS p ON c.reply_to = p.message_id
WHERE c.address <> p.address GROUP BY 1, 2
