WITH d AS (SELECT DISTINCT line_seq, producer, event_time, arrived_at, value FROM line_stream)
SELECT line_seq, producer, event_time, arrived_at,
       CAST(floor(epoch(arrived_at - event_time)) AS BIGINT) AS lateness_s
FROM d WHERE event_time < arrived_at - INTERVAL 1 hour
