WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY
      archived_at DESC NULLS LAST, sent_at DESC NULLS LAST, sender DESC NULLS LAST,
      subject DESC NULLS LAST, body DESC NULLS LAST, reply_to DESC NULLS LAST,
      list_id DESC NULLS LAST) AS rn
    FROM mail_archive) WHERE rn = 1),
s AS (SELECT message_id, CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month,
             message_id IN (SELECT reply_to FROM mail_archive WHERE reply_to IS NOT NULL) AS answered
      FROM latest WHERE NOT coalesce(reply_to <> 'null', false))
SELECT month, count(*) AS n_starts, count(*) FILTER (WHERE answered) AS n_answered,
       CAST(count(*) FILTER (WHERE answered) AS DOUBLE) / count(*) AS answer_rate
FROM s GROUP BY month
