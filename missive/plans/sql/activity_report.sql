WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY
      archived_at DESC NULLS LAST, sent_at DESC NULLS LAST, sender DESC NULLS LAST,
      subject DESC NULLS LAST, body DESC NULLS LAST, reply_to DESC NULLS LAST,
      list_id DESC NULLS LAST) AS rn FROM mail_archive) WHERE rn = 1),
timed AS (
  SELECT l.list_id, l.reply_to, replace(replace(split_part(rtrim(l.sender, ' '), ' ', -1), '<', ''), '>', '') AS address,
         t.sent_time FROM latest l JOIN (SELECT DISTINCT sent_at, sent_time FROM (:sql(mail_send_times))) t USING (sent_at)),
rows AS (SELECT *, CAST(year(sent_time) AS INTEGER) AS year, CAST(month(sent_time) AS INTEGER) AS month FROM timed)
SELECT CASE grouping_id(list_id, year, month) WHEN 0 THEN 'list_month' WHEN 1 THEN 'list_year' WHEN 3 THEN 'list'
            WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'all' END AS level,
       list_id, year, month, count(*) AS n_mails, count(DISTINCT address) AS n_senders,
       count(*) FILTER (reply_to IS NULL OR reply_to = 'null') AS n_starts
FROM rows GROUP BY GROUPING SETS ((list_id, year, month), (list_id, year), (list_id), (year, month), (year), ())
