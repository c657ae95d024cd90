WITH votes AS (SELECT DISTINCT message_id, annotator, lower(replace(trim(category, ' '), 'İ', 'i' || chr(775))) AS category FROM mail_labels),
sets AS (SELECT message_id, annotator, list(DISTINCT category) AS cats FROM votes GROUP BY 1, 2),
pairs AS (SELECT a.annotator AS annotator_a, b.annotator AS annotator_b,
                 len(list_intersect(a.cats, b.cats)) > 0 AS agree
          FROM sets a JOIN sets b ON a.message_id = b.message_id AND a.annotator < b.annotator)
SELECT annotator_a, annotator_b, count(*) AS n_common, count(*) FILTER (WHERE agree) AS n_agree,
       CAST(count(*) FILTER (WHERE agree) AS DOUBLE) / count(*) AS agree_rate
FROM pairs GROUP BY 1, 2
