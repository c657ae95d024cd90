WITH latest AS (:sql(upsert_mail_store)),
names AS (
  SELECT DISTINCT message_id, archived_at,
         unnest(regexp_extract_all(coalesce(subject, '') || ' ' || coalesce(body, ''), '[A-Za-z0-9_-]+')) AS issue
  FROM latest),
roots AS (:sql(thread_roots))
SELECT issue, root_id, count(*) AS n_mails, min(archived_at) AS first_archived_at
FROM names JOIN roots USING (message_id)
WHERE root_id IS NOT NULL AND regexp_full_match(issue, '[A-Z][A-Z0-9_]+-[1-9][0-9]*')
GROUP BY issue, root_id
