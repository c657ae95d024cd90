WITH w AS (SELECT unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word FROM line_stream),
c AS (SELECT word, count(*) AS total FROM w GROUP BY word)
SELECT word, unnest(range(1, total + 1)) AS n FROM c
