WITH votes AS (SELECT DISTINCT message_id, annotator, lower(replace(trim(category, ' '), 'İ', 'i' || chr(775))) AS category FROM mail_labels),
per AS (SELECT message_id, category, count(*) AS c FROM votes GROUP BY 1, 2),
agg AS (SELECT message_id, CAST(sum(c) AS BIGINT) AS n_votes, max(c) AS top, count(*) AS n_cat FROM per GROUP BY 1),
winners AS (SELECT p.message_id, min(p.category) AS category, count(*) AS n_top
            FROM per p JOIN agg a ON p.message_id = a.message_id AND p.c = a.top GROUP BY 1)
SELECT a.message_id, CASE WHEN w.n_top = 1 THEN w.category END AS category, a.n_votes, a.n_cat = 1 AS agreed
FROM agg a JOIN winners w USING (message_id)
