WITH r AS (
  SELECT message_id, list_id, strftime(archived_at, '%Y-%m') AS month,
         [coalesce(message_id, ''), coalesce(sent_at, ''), coalesce(sender, ''), coalesce(subject, ''),
          coalesce(body, ''), coalesce(reply_to, 'null')] AS fields,
         array_to_string(fields, '#|#') AS record
  FROM mail_archive)
SELECT message_id, list_id, month, record FROM r
WHERE string_split(record || '##//##', '##//##') = [record, ''] AND string_split(record, '#|#') = fields
