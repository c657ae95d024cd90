WITH latest AS (:sql(upsert_mail_store)),
builds AS (
  SELECT l.message_id AS id, regexp_extract(l.body, '^Build #[0-9]+ of ([^\x00-\x20]+) (FAILED|was fixed)', 1) AS branch,
         regexp_extract(l.body, '^Build #[0-9]+ of ([^\x00-\x20]+) (FAILED|was fixed)', 2) AS state, f.seen_at
  FROM latest l JOIN (SELECT message_id, min(archived_at) AS seen_at FROM mail_archive GROUP BY 1) f USING (message_id)),
runs AS (
  SELECT *, coalesce(sum(CASE WHEN state = 'was fixed' THEN 1 ELSE 0 END) OVER (
    PARTITION BY branch ORDER BY seen_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM builds WHERE branch <> ''),
outages AS (
  SELECT branch, min(seen_at) FILTER (state = 'FAILED') AS broken_at, max(seen_at) FILTER (state = 'was fixed') AS fixed_at,
         count(*) FILTER (state = 'FAILED') AS n_failures
  FROM runs GROUP BY branch, run)
SELECT branch, broken_at, fixed_at, n_failures,
       CAST(floor((epoch_us(fixed_at) - epoch_us(broken_at)) / 1000000) AS BIGINT) AS duration_s
FROM outages WHERE n_failures > 0
