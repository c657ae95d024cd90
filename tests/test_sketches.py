"""Approximate jobs stay within their stated error bounds."""

import os

from pyspark.sql import functions as F

from missive.functions.mail import address_of, calendar_month
from missive.functions.text import explode_words
from missive.plans.activity import approx_distinct_senders
from missive.plans.replies import approx_reply_latency_quantiles, reply_latency
from missive.plans.text import approx_distinct_words, heavy_hitter_words


def test_heavy_hitters_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(tables, "text_lines.parquet"))
    exact = dict(explode_words(lines).groupBy("word").count().collect())
    total = sum(exact.values())
    got = dict(heavy_hitter_words(spark, tables).collect())
    for word, c in exact.items():
        if c >= 0.001 * total:
            assert word in got
        if c < 0.0005 * total:
            assert word not in got
    for word, n in got.items():
        assert abs(n - exact[word]) <= 0.0005 * total


def test_approx_distinct_words(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(tables, "text_lines.parquet"))
    exact = explode_words(lines).select("word").distinct().count()
    est = approx_distinct_words(spark, tables).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_distinct_senders(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    mails = spark.read.parquet(os.path.join(tables, "mail_archive.parquet"))
    exact = dict(mails.groupBy(calendar_month("archived_at").alias("m"))
                 .agg(F.count_distinct(address_of("sender"))).collect())
    est = dict(approx_distinct_senders(spark, tables).collect())
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_latency_quantiles_rank_condition(spark, small):
    from missive.operators.replies import reply_latency as pairs_with_month
    from missive.sources.tables import read_table

    pairs = pairs_with_month(read_table(spark, small, "mail_archive")).where(
        F.col("latency_s").isNotNull())
    by_month = {}
    for r in pairs.select("month", "latency_s").collect():
        by_month.setdefault(r.month, []).append(r.latency_s)
    got = {r.month: r for r in approx_reply_latency_quantiles(spark, small).collect()}
    assert got.keys() == by_month.keys()
    for month, values in by_month.items():
        row = got[month]
        assert row.n_pairs == len(values)
        for q, v in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
            assert v in values
            at_most = sum(1 for x in values if x <= v) / len(values)
            below = sum(1 for x in values if x < v) / len(values)
            assert at_most >= q - 0.01 and below <= q + 0.01
    assert reply_latency(spark, small).count() >= pairs.count()
