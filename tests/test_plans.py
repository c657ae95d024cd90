"""Physical plan shape: pruning, pushdown, no Python in batch paths, one tokenizer pass."""

import pytest

from missive.catalog import JOBS

# Jobs that run Python on executors by design (a vectorised pandas summary).
PYTHON_ALLOWED = {"heavy_hitter_words"}
BATCH = [name for name in JOBS if not name.startswith("stream_")
         and name not in {"address_pagerank", "reply_components", "reply_triangles",
                          "thread_roots", "thread_stats", "top_threads"}]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(JOBS[name](spark, small))
    if name not in PYTHON_ALLOWED:
        assert "Python" not in plan and "ArrowEval" not in plan


def _final_plan(df) -> str:
    df.collect()
    plan = _plan(df)
    # The adaptive plan prints the final plan first; the top-level initial
    # plan starts at the beginning of a line.
    return plan.split("\n+- == Initial Plan ==")[0]


def test_tf_idf_tokenizes_once(spark, small):
    # df is derived from the tf aggregation, whose exchange both branches share.
    plan = _final_plan(JOBS["tf_idf"](spark, small))
    assert plan.count("Generate ") == 1 and "Reused" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(JOBS["mail_count"](spark, small))
    assert "ReadSchema: struct<sent_at:string,sender:string>" in plan


def test_reply_filter_reaches_the_scan(spark, small):
    plan = _plan(JOBS["reply_graph"](spark, small))
    assert "PushedFilters: [IsNotNull(reply_to), Not(EqualTo(reply_to,null))" in plan


def test_results_do_not_depend_on_partitioning(spark, small):
    base = sorted(map(tuple, JOBS["tf_idf"](spark, small).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, JOBS["tf_idf"](spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
