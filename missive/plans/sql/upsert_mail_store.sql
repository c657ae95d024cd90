WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY
      archived_at DESC NULLS LAST, sent_at DESC NULLS LAST, sender DESC NULLS LAST,
      subject DESC NULLS LAST, body DESC NULLS LAST, reply_to DESC NULLS LAST,
      list_id DESC NULLS LAST) AS rn
    FROM mail_archive) WHERE rn = 1)
SELECT message_id, sent_at, sender, subject, body, reply_to, list_id, archived_at FROM latest
