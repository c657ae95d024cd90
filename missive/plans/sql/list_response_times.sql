WITH m AS (
  SELECT *, CASE WHEN regexp_matches(sent_at, '-[^-]') THEN concat(split_part(sent_at, '-', 1), '-', split_part(sent_at, '-', 2)) END AS month,
         CASE WHEN regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}') THEN epoch(try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S'))::BIGINT END AS sent
  FROM mail_archive),
starts AS (
  SELECT * FROM m
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY
    archived_at DESC NULLS LAST, sent_at DESC NULLS LAST, sender DESC NULLS LAST,
    subject DESC NULLS LAST, body DESC NULLS LAST, reply_to DESC NULLS LAST,
    list_id DESC NULLS LAST) = 1),
t AS (
  SELECT s.message_id, s.list_id, s.month, min(r.sent - s.sent) AS latency
  FROM starts s JOIN m r ON r.reply_to = s.message_id
  WHERE NOT coalesce(s.reply_to <> 'null', false)
  GROUP BY ALL)
SELECT list_id, month, count(latency) AS n_answered, quantile_disc(latency, 0.5) AS median_s
FROM t WHERE latency IS NOT NULL GROUP BY list_id, month
