WITH w AS (SELECT unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word FROM text_lines)
SELECT word, count(*) AS n FROM w GROUP BY word
