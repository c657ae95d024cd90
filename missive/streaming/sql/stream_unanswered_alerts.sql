WITH opened AS (
  SELECT message_id, min(archived_at) AS opened_at, arg_min(list_id, (archived_at, list_id)) AS list_id
  FROM mail_archive WHERE reply_to IS NULL OR reply_to = 'null' GROUP BY message_id)
SELECT message_id, list_id, opened_at, opened_at + INTERVAL 7 DAY AS due_at FROM opened o
WHERE opened_at + INTERVAL 7 DAY < (SELECT max(archived_at) FROM mail_archive)
  AND NOT EXISTS (SELECT 1 FROM mail_archive r WHERE r.reply_to = o.message_id AND r.reply_to <> 'null'
                  AND r.archived_at <= o.opened_at + INTERVAL 7 DAY)
