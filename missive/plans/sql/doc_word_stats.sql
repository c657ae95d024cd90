WITH lines AS (
  SELECT doc_name, value, regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+') AS ws FROM text_lines),
per AS (SELECT doc_name, count(*) AS n_lines,
               count(*) FILTER (WHERE value IS NULL OR regexp_full_match(value, '[\x00-\x20]*')) AS n_blank,
               CAST(sum(coalesce(len(ws), 0)) AS BIGINT) AS n_words
        FROM lines GROUP BY doc_name),
dw AS (SELECT doc_name, count(DISTINCT word) AS n_distinct
       FROM (SELECT doc_name, unnest(ws) AS word FROM lines) GROUP BY doc_name)
SELECT per.doc_name, n_lines, n_blank, n_words, coalesce(n_distinct, 0) AS n_distinct
FROM per LEFT JOIN dw USING (doc_name)
