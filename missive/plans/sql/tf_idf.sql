WITH terms AS (
  SELECT message_id, unnest(regexp_extract_all(regexp_replace(lower(replace(coalesce(split_part(regexp_replace(regexp_replace(body, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', ''), '>', 1), ''), 'İ', 'i' || chr(775))), '[^a-z0-9 ]', '', 'g'), '[a-z0-9]+')) AS term FROM mail_archive),
kept AS (SELECT * FROM terms WHERE NOT list_contains(:stop_words, term)),
tf AS (SELECT message_id, term, count(*) AS tf FROM kept GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM mail_archive)
SELECT tf.message_id, tf.term, CAST(tf.tf AS DOUBLE) * n.n / df.df AS tfidf
FROM tf JOIN df USING (term) CROSS JOIN n
