WITH m AS (
  SELECT DISTINCT translate(split_part(rtrim(sender, ' '), ' ', -1), '<>', '') AS address,
         date_trunc('month', archived_at) AS month
  FROM mail_archive),
c AS (SELECT address, min(month) AS cohort FROM m GROUP BY address),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
g AS (SELECT cohort, cohort_size, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM m)) + 1)) AS since FROM s),
a AS (SELECT cohort, date_diff('month', cohort, month) AS since, count(*) AS n FROM m JOIN c USING (address) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort, since::INTEGER AS months_since, cohort_size,
       coalesce(n, 0) AS n_active, coalesce(n, 0)::DOUBLE / cohort_size AS retention
FROM g LEFT JOIN a USING (cohort, since)
