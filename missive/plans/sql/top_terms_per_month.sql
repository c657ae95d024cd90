WITH terms AS (
  SELECT message_id, strftime(archived_at, '%Y-%m') AS month, unnest(regexp_extract_all(regexp_replace(lower(replace(coalesce(split_part(regexp_replace(regexp_replace(body, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '>', 1), ''), 'İ', 'i' || chr(775))), '[^a-z0-9 ]', '', 'g'), '[a-z0-9]+')) AS term FROM mail_archive),
kept AS (SELECT * FROM terms WHERE NOT list_contains(:stop_words, term)),
c AS (SELECT month, term, count(DISTINCT message_id) AS n_mails FROM kept GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n_mails DESC, term) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, term, n_mails FROM r WHERE rank <= 20
