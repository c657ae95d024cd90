WITH terms AS (
  SELECT message_id, unnest(regexp_extract_all(regexp_replace(lower(replace(coalesce(split_part(regexp_replace(regexp_replace(body, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '>', 1), ''), 'İ', 'i' || chr(775))), '[^a-z0-9 ]', '', 'g'), '[a-z0-9]+')) AS term FROM mail_archive),
kept AS (SELECT * FROM terms WHERE NOT list_contains(:stop_words, term))
SELECT term, count(DISTINCT message_id) AS df, (SELECT count(*) FROM mail_archive) AS n_docs
FROM kept GROUP BY term
