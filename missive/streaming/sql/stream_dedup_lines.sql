WITH d AS (SELECT DISTINCT line_seq, producer, event_time, arrived_at, value FROM line_stream)
SELECT line_seq, producer, event_time, arrived_at, value FROM d
