WITH RECURSIVE latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY
      archived_at DESC NULLS LAST, sent_at DESC NULLS LAST, sender DESC NULLS LAST,
      subject DESC NULLS LAST, body DESC NULLS LAST, reply_to DESC NULLS LAST,
      list_id DESC NULLS LAST) AS rn
    FROM mail_archive) WHERE rn = 1),
base AS (
  SELECT l.message_id, l.reply_to, NOT coalesce(l.reply_to <> 'null', false) AS is_start,
         EXISTS (SELECT 1 FROM latest x WHERE x.message_id = l.reply_to) AS has_parent
  FROM latest l),
walk(message_id, cur, depth) AS (
  SELECT message_id, message_id, 0 FROM base
  UNION ALL
  SELECT w.message_id, b.reply_to, w.depth + 1
  FROM walk w JOIN base b ON w.cur = b.message_id
  WHERE NOT b.is_start AND b.has_parent AND w.depth <= (SELECT count(*) FROM base)),
ends AS (
  SELECT w.message_id, w.cur AS root_id, w.depth, NOT b.is_start AS orphan
  FROM walk w JOIN base b ON w.cur = b.message_id
  WHERE b.is_start OR NOT b.has_parent),
roots AS (
  SELECT b.message_id, e.root_id, CAST(e.depth AS INTEGER) AS depth, coalesce(e.orphan, false) AS orphan
  FROM base b LEFT JOIN ends e USING (message_id)),
members AS (
  SELECT r.root_id, translate(split_part(rtrim(l.sender, ' '), ' ', -1), '<>', '') AS address
  FROM roots r JOIN latest l USING (message_id) WHERE r.root_id IS NOT NULL),
root_month AS (
  SELECT message_id AS root_id,
         CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month
  FROM latest)
SELECT month, count(DISTINCT root_id) AS n_threads, count(DISTINCT address) AS n_participants
FROM members JOIN root_month USING (root_id) GROUP BY month
