SELECT DISTINCT message_id, sent_at, sender, subject, body, reply_to, list_id, archived_at
FROM mail_archive
