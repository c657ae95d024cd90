"""Jobs whose rows mostly share one key: right values, and the key's rows dealt over tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from missive.catalog import JOBS
from missive.operators.duplicates import exact_duplicate_bodies
from missive.operators.graph import _large_star, _pass_ranks, _small_star, pagerank
from missive.operators.hot_keys import with_group_value
from missive.operators.replies import latency_by_month
from missive.operators.terms import term_index, term_postings


def test_group_values_reach_every_row(spark):
    rows = [("hot", i) for i in range(500)] + [("rare", 7), ("rare", 7), (None, 1)]
    df = spark.createDataFrame(rows, "k string, v long")
    counted = with_group_value(df, "k", "v", F.count("*"), F.sum, "n")
    assert counted.columns == ["k", "v", "n"]
    assert Counter(map(tuple, counted.collect())) == Counter(
        [("hot", i, 500) for i in range(500)] + [("rare", 7, 2)] * 2)
    least = with_group_value(df, "k", "v", F.min("v"), F.min, "least")
    assert {tuple(r) for r in least.select("k", "least").collect()} == {("hot", 0), ("rare", 7)}


def test_a_frequent_term_is_joined_by_parts(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = JOBS["tf_idf"](spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("term" in line and "_part" in line for line in joins)


def test_monthly_median_is_exact(spark):
    draw = random.Random(5)
    rows = [(month, draw.choice([draw.randint(-9000, 9000), 3600, 60])) for month in "abc" for _ in range(301)]
    rows += [("even", 1), ("even", 90_000), ("one", -1), ("one", None)]
    got = {r.month: (r.n_pairs, r.median_s, r.mean_s) for r in
           latency_by_month(spark.createDataFrame(rows, "month string, latency_s long")).collect()}
    for month in ("a", "b", "c", "even", "one"):
        own = sorted(s for m, s in rows if m == month and s is not None)
        assert got[month] == (len(own), own[(len(own) - 1) // 2], sum(own) / len(own))


def test_posting_blocks_hold_the_index(spark, small):
    mails = spark.read.parquet(f"{small}/mail_archive.parquet")
    blocks = term_postings(mails, block_size=10)
    assert blocks.where("n > 40 OR n != size(message_ids)").isEmpty() and not blocks.where("block > 5").isEmpty()
    joined = blocks.groupBy("term").agg(F.sort_array(F.flatten(F.collect_list("message_ids"))).alias("message_ids"), F.sum("n").alias("n"))
    whole = term_index(mails)
    assert joined.count() == whole.count() and joined.exceptAll(whole).isEmpty()


def test_posting_lists_go_on_over_batches(spark):
    rows = [(f"m{i % 700:03}", "hot hot" + " rare" * (i % 100 == 0) + f" own{i % 700}") for i in range(1000)] + [(None, "hot lost")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        index = term_index(spark.createDataFrame(rows, "message_id string, body string").repartition(5))
        got = {r.term: (r.message_ids, r.n) for r in index.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {"lost": set()}
    for mail, body in rows[:-1]:
        for term in body.split():
            want.setdefault(term, set()).add(mail)
    assert got == {term: (sorted(ids), len(ids)) for term, ids in want.items()}


def test_no_task_holds_the_lists_of_all_its_terms(spark, small):
    plan = executed_plan(term_index(spark.read.parquet(f"{small}/mail_archive.parquet")))
    assert "Sort [term" in plan and "collect_list" not in plan


@pytest.fixture
def tiny_partitions(spark):
    """Adaptive execution that takes every partition for a large one."""
    tiny = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000"}
    for name, value in tiny.items():
        spark.conf.set(name, value)
    yield
    for name in tiny:
        spark.conf.unset(name)


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_mails_of_a_common_text_are_split(spark, tiny_partitions):
    rows = [(f"m{i}", "a@x.example", "the same text" if i % 3 else f"text {i}") for i in range(6000)]
    mails = spark.createDataFrame(rows, "message_id string, sender string, body string").repartition(16)
    shared = exact_duplicate_bodies(mails)
    assert "skew=true" in executed_plan(shared)
    assert [tuple(r) for r in shared.collect()] == [("the same text", 4000, 1)]


def test_edges_of_a_hub_are_dealt_out(spark, tiny_partitions):
    edges = spark.createDataFrame([("hub", f"n{i}") for i in range(2000)] + [("a", "hub")], "u string, v string")
    for star in (_large_star, _small_star):
        joins = [line for line in executed_plan(star(edges)).splitlines() if "Join" in line]
        assert joins and all("_part" in line for line in joins)


def test_ranks_do_not_depend_on_blocks(spark):
    edges = spark.createDataFrame([("hub", f"n{i}", 1 + i % 3) for i in range(40)] + [(f"n{i}", "hub", 1) for i in range(0, 40, 2)],
                                  "replier string, author string, n_replies long")
    whole, dealt = (dict(pagerank(edges, block_size=size).collect()) for size in (100_000, 3))
    assert dealt == pytest.approx(whole, rel=1e-9) and len(dealt) == 41


def test_ranks_are_not_broadcast(spark):
    links = spark.createDataFrame([("a", 0, "b", 0.85), ("a", 1, "c", 0.4), ("b", 0, "a", 0.85)], "src string, block long, dst string, p double")
    ones = spark.createDataFrame([("a", 2, 1.0), ("b", 1, 1.0), ("c", 0, 1.0)], "node string, blocks long, y double")
    ranks = _pass_ranks(links, ones, ones)
    assert "Broadcast" not in executed_plan(ranks)
    assert {r.node: (r.blocks, r.y) for r in ranks.collect()} == {"a": (2, 1.85), "b": (1, 1.85), "c": (0, 1.4)}
