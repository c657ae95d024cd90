WITH scores AS (:sql(tf_idf)),
asked(phrase, term) AS (VALUES
  ('Errors on master', 'errors'), ('Errors on master', 'on'), ('Errors on master', 'master'),
  ('maybe run the tests', 'maybe'), ('maybe run the tests', 'run'), ('maybe run the tests', 'the'), ('maybe run the tests', 'tests')),
hits AS (
  SELECT phrase, message_id, round(sum(tfidf), 6) AS score FROM scores JOIN asked USING (term) GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, message_id) AS INTEGER) AS rank FROM hits)
SELECT phrase, rank, message_id, subject, score FROM ranked JOIN (:sql(upsert_mail_store)) USING (message_id) WHERE rank <= 10
