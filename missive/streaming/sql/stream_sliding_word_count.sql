WITH d AS (SELECT DISTINCT line_seq, producer, event_time, arrived_at, value FROM line_stream), t AS (SELECT * FROM d WHERE event_time >= arrived_at - INTERVAL 1 hour),
w AS (SELECT time_bucket(INTERVAL 15 minutes, event_time) AS b, unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word FROM t),
s AS (SELECT b - k * INTERVAL 15 minutes AS window_start, word FROM w, range(0, 4) AS r(k))
SELECT window_start, word, count(*) AS n FROM s GROUP BY 1, 2
