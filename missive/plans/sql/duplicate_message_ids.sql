WITH v AS (
  SELECT message_id, count(*) AS n, min(archived_at) AS lo, max(archived_at) AS hi
  FROM mail_archive GROUP BY message_id, sent_at, sender, subject, body, reply_to, list_id, archived_at)
SELECT message_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(lo) AS first_archived_at, max(hi) AS last_archived_at
FROM v GROUP BY message_id HAVING sum(n) >= 2
