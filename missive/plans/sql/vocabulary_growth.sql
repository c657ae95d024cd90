WITH terms AS (
  SELECT message_id, strftime(archived_at, '%Y-%m') AS month, unnest(regexp_extract_all(regexp_replace(lower(replace(coalesce(split_part(regexp_replace(regexp_replace(body, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '>', 1), ''), 'İ', 'i' || chr(775))), '[^a-z0-9 ]', '', 'g'), '[a-z0-9]+')) AS term FROM mail_archive),
kept AS (SELECT * FROM terms WHERE NOT list_contains(:stop_words, term)),
months AS (SELECT DISTINCT strftime(archived_at, '%Y-%m') AS month FROM mail_archive),
used AS (SELECT month, count(DISTINCT term) AS n_terms FROM kept GROUP BY month),
firsts AS (SELECT term, min(month) AS month FROM kept GROUP BY term),
new AS (SELECT month, count(*) AS n_new FROM firsts GROUP BY month)
SELECT months.month, coalesce(n_terms, 0) AS n_terms, coalesce(n_new, 0) AS n_new
FROM months LEFT JOIN used USING (month) LEFT JOIN new USING (month)
