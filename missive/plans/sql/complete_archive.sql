WITH records AS (
  SELECT p.archive_name, record_no, regexp_replace(message_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS message_id,
         sent_at, sender, subject, body, regexp_replace(reply_to, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS reply_to, list_id
  FROM (:sql(parse_archive)) p JOIN archive_files f ON f.archive_name = p.archive_name),
stored AS (:sql(upsert_mail_store))
SELECT *, 'table' AS source FROM stored
UNION ALL
SELECT message_id, sent_at, sender, subject, body, reply_to, list_id, NULL, 'file' FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY archive_name, record_no) AS place FROM records
  WHERE message_id != '' AND message_id NOT IN (SELECT message_id FROM stored))
WHERE place = 1
