WITH pieces AS (
  SELECT archive_name, list_id, CAST(generate_subscripts(parts, 1) AS BIGINT) AS record_no, unnest(parts) AS raw
  FROM (SELECT archive_name, list_id, string_split(payload, '##//##') AS parts FROM archive_files)),
classified AS (
  SELECT *, regexp_full_match(raw, '[\x00-\x20]*') AS blank, string_split(raw, '#|#') AS fields FROM pieces)
SELECT archive_name, list_id, count(*) AS n_pieces, count(*) FILTER (WHERE blank) AS n_blank,
       count(*) FILTER (WHERE NOT blank AND len(fields) < 6) AS n_short,
       count(*) FILTER (WHERE NOT blank AND len(fields) = 6) AS n_exact,
       count(*) FILTER (WHERE NOT blank AND len(fields) > 6) AS n_long
FROM classified GROUP BY archive_name, list_id
