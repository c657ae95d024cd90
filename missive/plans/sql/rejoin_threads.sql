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
  FROM base b LEFT JOIN ends e USING (message_id))
,
s AS (
  SELECT message_id, archived_at, trim(lower(subject), (SELECT string_agg(chr(i::INTEGER), '') FROM range(1, 33) t(i))) AS subject
  FROM latest JOIN roots USING (message_id) WHERE root_id = message_id),
b AS (SELECT *, regexp_replace(subject, '^((re:|aw:)[\x00-\x20]*)+', '') AS base, regexp_matches(subject, '^(re:|aw:)') AS lost FROM s),
joined AS (
  SELECT l.message_id AS root_id, first(p.message_id ORDER BY p.archived_at DESC, p.message_id) AS thread_id
  FROM b l JOIN b p ON l.base = p.base AND p.archived_at < l.archived_at
  WHERE l.lost AND NOT p.lost AND l.base <> ''
  GROUP BY l.message_id)
SELECT message_id, root_id, coalesce(thread_id, root_id) AS thread_id FROM roots LEFT JOIN joined USING (root_id)
