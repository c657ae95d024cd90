"""Invariants that tie the jobs together, checked on the odd-rows tables."""

from pyspark.sql import functions as F

from missive.catalog import JOBS


def _rows(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet")


def test_counts_sum_to_rows(spark, odd):
    n = _rows(spark, odd, "mail_archive").count()
    for job in ("mail_count", "mail_count_folded"):
        assert JOBS[job](spark, odd).agg(F.sum("n_mails")).first()[0] == n
    activity = JOBS["monthly_list_activity"](spark, odd)
    assert activity.where(F.col("n_starts") + F.col("n_replies") != F.col("n_mails")).count() == 0


def test_document_frequency_bounds(spark, odd):
    stats = JOBS["document_frequency"](spark, odd)
    n = _rows(spark, odd, "mail_archive").count()
    assert stats.where((F.col("df") < 1) | (F.col("df") > F.col("n_docs"))
                       | (F.col("n_docs") != n)).count() == 0


def test_reply_graph_laws(spark, odd):
    coded = {(r.replier, r.author): r.n_replies for r in JOBS["reply_graph"](spark, odd).collect()}
    full = {(r.replier, r.author): r.n_replies for r in JOBS["reply_graph_all"](spark, odd).collect()}
    assert all(k in full and full[k] >= v for k, v in coded.items())
    monthly = (JOBS["reply_graph_monthly"](spark, odd).groupBy("replier", "author")
               .agg(F.sum("n_replies").alias("n")))
    assert {(r.replier, r.author): r.n for r in monthly.collect()} == full
    by_list = (JOBS["reply_graph_by_list"](spark, odd).groupBy("replier", "author")
               .agg(F.sum("n_replies").alias("n")))
    assert {(r.replier, r.author): r.n for r in by_list.collect()} == full


def test_vocabulary_growth_new_terms_sum_to_vocabulary(spark, odd):
    growth = JOBS["vocabulary_growth"](spark, odd)
    vocabulary = JOBS["document_frequency"](spark, odd).count()
    assert growth.agg(F.sum("n_new")).first()[0] == vocabulary


def test_archive_pieces_add_up(spark, odd):
    report = JOBS["archive_file_report"](spark, odd)
    assert report.where(F.col("n_pieces") != F.col("n_blank") + F.col("n_short")
                        + F.col("n_exact") + F.col("n_long")).count() == 0
    totals = report.agg(F.sum("n_exact") + F.sum("n_long"), F.sum("n_short")).first()
    assert JOBS["parse_archive"](spark, odd).count() == totals[0]
    assert JOBS["archive_rejects"](spark, odd).count() == totals[1]


def test_word_counts_agree_across_jobs(spark, odd):
    words = JOBS["word_count"](spark, odd)
    per_doc = JOBS["doc_word_stats"](spark, odd)
    assert words.agg(F.sum("n")).first()[0] == per_doc.agg(F.sum("n_words")).first()[0]
