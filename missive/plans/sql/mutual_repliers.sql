WITH m AS (
  SELECT message_id, reply_to, list_id, archived_at, sent_at, body,
         CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month,
         translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address,
         coalesce(reply_to <> 'null', false) AS is_reply
  FROM mail_archive),
edges AS (
  SELECT r.address AS replier, p.address AS author, count(*) AS n_replies
  FROM m AS r JOIN m AS p ON r.reply_to = p.message_id
  WHERE r.is_reply AND r.address <> p.address
  GROUP BY 1, 2)
SELECT a.replier AS address_a, a.author AS address_b, a.n_replies AS n_a_to_b, b.n_replies AS n_b_to_a
FROM edges a JOIN edges b ON a.replier = b.author AND a.author = b.replier
WHERE a.replier < a.author
