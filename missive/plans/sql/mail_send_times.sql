WITH read AS (
  SELECT *, regexp_full_match(sent_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d [A-Z][a-z][a-z] \d{4} \d\d:\d\d:\d\d [+-]\d{4}') AS named,
         regexp_full_match(sent_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AS zulu FROM mail_archive),
timed AS (
  SELECT *, CASE WHEN named THEN try_strptime(sent_at, '%a, %d %b %Y %H:%M:%S %z') AT TIME ZONE 'UTC'
                 WHEN zulu THEN try_strptime(sent_at, '%Y-%m-%dT%H:%M:%SZ')
                 WHEN regexp_full_match(sent_at, '\d{4}-\d\d?-\d\d?-\d\d?:\d\d:\d\d') THEN try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S')
                 WHEN regexp_full_match(sent_at, '\d{4}-\d\d-\d\d') THEN try_strptime(sent_at, '%Y-%m-%d') END AS sent_time FROM read)
SELECT message_id, archived_at, sent_at, sent_time, coalesce((named OR zulu) AND sent_time IS NOT NULL, false) AS has_zone FROM timed
