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
  GROUP BY 1, 2),
s AS (SELECT replier AS address, CAST(sum(n_replies) AS BIGINT) AS n_sent, count(*) AS n_sent_to FROM edges GROUP BY 1),
r AS (SELECT author AS address, CAST(sum(n_replies) AS BIGINT) AS n_received, count(*) AS n_received_from FROM edges GROUP BY 1)
SELECT coalesce(s.address, r.address) AS address, coalesce(n_sent, 0) AS n_sent, coalesce(n_received, 0) AS n_received,
       coalesce(n_sent_to, 0) AS n_sent_to, coalesce(n_received_from, 0) AS n_received_from
FROM s FULL OUTER JOIN r ON s.address = r.address
