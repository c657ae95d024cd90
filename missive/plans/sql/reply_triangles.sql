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
und AS (SELECT DISTINCT least(replier, author) AS u, greatest(replier, author) AS v FROM edges),
nb AS (SELECT u AS node, v AS nb FROM und UNION ALL SELECT v, u FROM und),
deg AS (SELECT node, count(*) AS degree FROM nb GROUP BY node),
tri AS (SELECT a.node, count(*) AS t FROM nb a JOIN nb b ON a.node = b.node AND a.nb < b.nb
        JOIN und c ON c.u = a.nb AND c.v = b.nb GROUP BY a.node)
SELECT deg.node AS address, degree, coalesce(t, 0) AS triangles FROM deg LEFT JOIN tri USING (node)
