SELECT list_id, count(*) AS n_mails, count(*) FILTER (WHERE body IS NULL) AS n_null_body,
       CAST(sum(coalesce(length(body), 0)) AS BIGINT) AS total_chars,
       CAST(max(coalesce(length(body), 0)) AS BIGINT) AS max_chars,
       CAST(sum(coalesce(length(body), 0)) AS DOUBLE) / count(*) AS avg_chars
FROM mail_archive GROUP BY list_id
