WITH pieces AS (
  SELECT archive_name, list_id, CAST(generate_subscripts(parts, 1) AS BIGINT) AS record_no, unnest(parts) AS raw
  FROM (SELECT archive_name, list_id, string_split(payload, '##//##') AS parts FROM archive_files)),
classified AS (
  SELECT *, regexp_full_match(raw, '[\x00-\x20]*') AS blank, string_split(raw, '#|#') AS fields FROM pieces)
SELECT archive_name, record_no, CAST(len(fields) AS INTEGER) AS n_fields, raw
FROM classified WHERE NOT blank AND len(fields) < 6
