WITH l AS (SELECT regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+') AS ws FROM text_lines),
p AS (SELECT ws[i] AS first, ws[i + 1] AS second FROM l, range(1, CAST(len(ws) AS BIGINT)) AS t(i))
SELECT first, second, count(*) AS n FROM p GROUP BY 1, 2
