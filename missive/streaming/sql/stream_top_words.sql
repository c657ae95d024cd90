WITH d AS (SELECT DISTINCT line_seq, producer, event_time, arrived_at, value FROM line_stream), t AS (SELECT * FROM d WHERE event_time >= arrived_at - INTERVAL 1 hour),
w AS (SELECT time_bucket(INTERVAL 10 minutes, event_time) AS window_start, unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS word FROM t),
c AS (SELECT window_start, word, count(*) AS n FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank FROM c)
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 3
