WITH RECURSIVE latest AS (
  SELECT message_id, reply_to, archived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY
      archived_at DESC NULLS LAST, sent_at DESC NULLS LAST, sender DESC NULLS LAST,
      subject DESC NULLS LAST, body DESC NULLS LAST, reply_to DESC NULLS LAST,
      list_id DESC NULLS LAST) AS rn
    FROM mail_archive) WHERE rn = 1),
walk(message_id, root_id, depth, path) AS (
  SELECT message_id, message_id, 0, [(archived_at, message_id)] FROM latest l
  WHERE NOT coalesce(reply_to <> 'null', false)
     OR NOT EXISTS (SELECT 1 FROM latest p WHERE p.message_id = l.reply_to)
  UNION ALL
  SELECT l.message_id, w.root_id, w.depth + 1, list_append(w.path, (l.archived_at, l.message_id))
  FROM walk w JOIN latest l ON l.reply_to = w.message_id AND l.reply_to <> 'null')
SELECT root_id, row_number() OVER (PARTITION BY root_id ORDER BY path) AS position, message_id, depth FROM walk
