"""Thread reconstruction and the mail store on small made-up archives."""

import datetime as dt

from pyspark.sql import functions as F

from missive.operators.store import merge_into_store, read_store, store_rows
from missive.operators.threads import thread_roots, thread_stats

SCHEMA = ("message_id string, sent_at string, sender string, subject string, body string, "
          "reply_to string, list_id long, archived_at timestamp_ntz")
T0 = dt.datetime(2015, 1, 1)


def _mail(mid, parent, minutes=0, sender="a@x", body="b", subject="s"):
    return (mid, "2015-01-01-00:00:00", sender, subject, body, parent, 101,
            T0 + dt.timedelta(minutes=minutes))


def test_thread_roots_chain_orphan_cycle(spark):
    # Made-up ids: a 40-deep chain, an orphan subtree, a two-cycle with a tail,
    # a self-loop, and a root whose latest version turned into a reply.
    chain = [_mail("c0", "null")] + [_mail(f"c{i}", f"c{i - 1}") for i in range(1, 41)]
    orphan = [_mail("o1", "missing"), _mail("o2", "o1")]
    cycle = [_mail("y1", "y2"), _mail("y2", "y1"), _mail("y3", "y2"), _mail("self", "self")]
    versions = [_mail("v", "null", 0), _mail("v", "c0", 5), _mail("w", "v")]
    nulls = [_mail("n", None)]
    df = spark.createDataFrame(chain + orphan + cycle + versions + nulls, SCHEMA)
    got = {r.message_id: (r.root_id, r.depth, r.orphan) for r in thread_roots(df).collect()}
    assert got["c40"] == ("c0", 40, False)
    assert got["o1"] == ("o1", 0, True) and got["o2"] == ("o1", 1, True)
    for m in ("y1", "y2", "y3", "self"):
        assert got[m] == (None, None, False)
    assert got["v"] == ("c0", 1, False) and got["w"] == ("c0", 2, False)
    assert got["n"] == ("n", 0, False)
    stats = {r.root_id: r for r in thread_stats(df).collect()}
    assert stats["c0"].n_mails == 43 and stats["c0"].max_depth == 40
    assert stats["o1"].orphan is True


def test_store_merge_any_batches_any_order(spark, tmp_path):
    rows = [_mail("a", "null", 0, body="v1"), _mail("a", "null", 9, body="v2"),
            _mail("a", "null", 9, body="v3"), _mail("b", "a", 1), _mail("b", "a", 1),
            _mail("c", "b", 2, subject=None), _mail("c", "b", 2, subject="z")]
    df = spark.createDataFrame(rows, SCHEMA)
    want = sorted(map(tuple, store_rows(df).collect()))
    assert {r[0]: r[4] for r in want}["a"] == "v3"
    assert {r[0]: r[3] for r in want}["c"] == "z"
    for order in ([0, 1, 2], [2, 1, 0]):
        store = str(tmp_path / f"store{order[0]}")
        parts = [df.where(F.col("message_id") == m) for m in ("a", "b", "c")]
        for i in order:
            merge_into_store(spark, store, parts[i])
        merge_into_store(spark, store, parts[order[0]])
        assert sorted(map(tuple, read_store(spark, store).collect())) == want


def test_latest_version_ties_decided_by_body(spark):
    from missive.operators.store import latest_versions

    # Made-up ids: equal archive time, sender and subject; the body decides,
    # and with it which parent the winning version names.
    rows = [_mail("t", "p1", 3, body="aaa"), _mail("t", "p2", 3, body="bbb"),
            _mail("u", "p1", 3, body=None), _mail("u", "p2", 3, body=""),
            _mail("s", "p1", 3), _mail("s", "p1", 3), _mail("r", "old", 1), _mail("r", "new", 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = dict(latest_versions(df, columns=("reply_to",)).collect())
    assert got == {"t": "p2", "u": "p2", "s": "p1", "r": "new"}
    full = {r.message_id: r.reply_to for r in latest_versions(df).collect()}
    assert full == got
