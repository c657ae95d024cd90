WITH d AS (SELECT DISTINCT line_seq, producer, event_time, arrived_at, value FROM line_stream),
w AS (SELECT unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word FROM d)
SELECT word, count(*) AS n FROM w GROUP BY word
