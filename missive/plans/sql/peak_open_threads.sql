WITH latest AS (
  SELECT message_id, arg_max(list_id, (archived_at, sent_at, sender, coalesce(subject, ''), coalesce(body, ''), coalesce(reply_to, ''), list_id)) AS list_id
  FROM mail_archive GROUP BY message_id),
threads AS (SELECT s.*, l.list_id FROM (:sql(thread_stats)) s JOIN latest l ON l.message_id = s.root_id),
open AS (
  SELECT a.list_id, a.first_archived_at AS moment, count(*) AS n
  FROM (SELECT DISTINCT list_id, first_archived_at FROM threads) a
  JOIN threads b ON a.list_id = b.list_id AND a.first_archived_at BETWEEN b.first_archived_at AND b.last_archived_at
  GROUP BY ALL)
SELECT list_id, (SELECT count(*) FROM threads t WHERE t.list_id = o.list_id) AS n_threads, max(n) AS max_open,
       arg_min(moment, (-n, moment)) AS reached_at FROM open o GROUP BY list_id
