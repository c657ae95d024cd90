WITH d AS (SELECT DISTINCT line_seq, producer, event_time, arrived_at, value FROM line_stream), t AS (SELECT * FROM d WHERE event_time >= arrived_at - INTERVAL 1 hour),
o AS (SELECT producer, event_time, lag(event_time) OVER (PARTITION BY producer ORDER BY event_time) AS prev FROM t),
g AS (SELECT producer, event_time,
             sum(CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 5 minutes THEN 1 ELSE 0 END)
               OVER (PARTITION BY producer ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS grp
      FROM o)
SELECT producer, min(event_time) AS session_start, max(event_time) + INTERVAL 5 minutes AS session_end,
       count(*) AS n_lines
FROM g GROUP BY producer, grp
