WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY
      archived_at DESC NULLS LAST, sent_at DESC NULLS LAST, sender DESC NULLS LAST,
      subject DESC NULLS LAST, body DESC NULLS LAST, reply_to DESC NULLS LAST,
      list_id DESC NULLS LAST) AS rn
    FROM mail_archive) WHERE rn = 1)
SELECT message_id, translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address, CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month, list_id
FROM latest
WHERE NOT coalesce(reply_to <> 'null', false)
  AND message_id NOT IN (SELECT reply_to FROM mail_archive WHERE reply_to IS NOT NULL)
