WITH t AS (
  SELECT try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') AS ts FROM mail_archive
  WHERE regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}'))
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_mails
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
