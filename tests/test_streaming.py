"""Streams from files, across stops and restarts from the same checkpoint."""

import datetime as dt
import functools
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from missive.sources.lines import read_line_stream
from missive.streaming import jobs
from missive.streaming.common import batch_folder_writer, read_batches, run, start
from missive.streaming.lines import open_sessions
from missive.streaming.words import open_window_counts, per_record_counts, rank_windows, running_counts
from missive.testing import diff


def _drop(folder, name, text, stamp):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    os.utime(path, (stamp, stamp))


def _by_batch(df, value):
    out = {}
    for row in df.collect():
        out.setdefault(row.batch_id, []).append((row.word, row[value]))
    return [sorted(v) for _, v in sorted(out.items())]


def test_line_stream_per_batch_and_per_record_across_restart(spark, tmp_path):
    src, out1, out2 = tmp_path / "in", tmp_path / "batches", tmp_path / "records"
    src.mkdir()
    now = time.time() - 100
    _drop(src, "1.txt", "to be to\n", now)
    _drop(src, "2.txt", "Be, or\n", now + 10)

    def launch():
        lines = read_line_stream(spark, str(src), maxFilesPerTrigger="1")
        q1 = start(running_counts(lines), str(tmp_path / "c1"),
                   sink=batch_folder_writer(str(out1)), output_mode="update")
        q2 = start(per_record_counts(lines), str(tmp_path / "c2"), path=str(out2))
        run(q1)
        run(q2)

    launch()
    _drop(src, "3.txt", "TO\n", now + 20)
    launch()
    batches = _by_batch(read_batches(spark, str(out1), "word string, n long"), "n")
    assert batches == [[("be", 1), ("to", 2)], [("be", 2), ("or", 1)], [("to", 3)]]
    records = sorted(tuple(r) for r in spark.read.parquet(str(out2)).collect())
    assert records == [("be", 1), ("be", 2), ("or", 1), ("to", 1), ("to", 2), ("to", 3)]


def _split_table(spark, tables_dir, name, order, parts, dest):
    """Copy a table into ``parts`` parquet files in arrival order."""
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).sort_by(order)
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return folder, paths


def _replay_in_two_runs(spark, small, tmp_path, name, order, job):
    tables = tmp_path / "tables"
    folder, parts = _split_table(spark, small, name, order, 3, str(tables))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stamp = time.time() - 100
    for i, (path, chunk) in enumerate(parts[:2]):
        pq.write_table(chunk, path)
        os.utime(path, (stamp + i, stamp + i))
    run(job(spark, str(tables), out, ckpt))
    path, chunk = parts[2]
    pq.write_table(chunk, path)
    os.utime(path, (stamp + 5, stamp + 5))
    run(job(spark, str(tables), out, ckpt))
    return out


def test_word_count_restart_equals_batch(spark, small, tmp_path):
    out = _replay_in_two_runs(spark, small, tmp_path, "line_stream", "arrived_at", jobs.word_count_job)
    final = dict(read_batches(spark, out, "word string, n long").groupBy("word")
                 .agg(F.max("n")).collect())
    expected = dict(jobs.stream_word_count(spark, small).collect())
    assert final == expected and sum(final.values()) > 0


LINES, MAILS = ("line_stream", "arrived_at"), ("mail_archive", "archived_at")


@pytest.mark.parametrize("source, job, whole, schema, keys", [
    (LINES, functools.partial(jobs.word_count_job, dedup=True), jobs.stream_word_count_dedup, "word string, n long", ["word"]),
    (LINES, functools.partial(jobs.windowed_job, length="1 hour", slide="15 minutes"), jobs.stream_sliding_word_count,
     "window_start timestamp_ntz, word string, n long", ["window_start", "word"]),
    (MAILS, jobs.mail_count_job, jobs.stream_mail_count, "month string, address string, n_mails long", ["month", "address"]),
])
def test_counts_go_on_after_a_restart(spark, small, tmp_path, source, job, whole, schema, keys):
    out = _replay_in_two_runs(spark, small, tmp_path, *source, job)
    expected = whole(spark, small)
    got = read_batches(spark, out, schema).groupBy(*keys).agg(F.max(expected.columns[-1]))
    assert diff(got.collect(), expected.collect()) == "" and not expected.isEmpty()


def test_late_lines_restart_emits_each_once(spark, small, tmp_path):
    out = _replay_in_two_runs(spark, small, tmp_path, *LINES, jobs.late_lines_job)
    expected = jobs.stream_late_lines(spark, small)
    assert diff(spark.read.parquet(out).collect(), expected.collect()) == "" and not expected.isEmpty()


@pytest.mark.parametrize("job, whole, still_open", [
    (jobs.top_words_job, jobs.stream_top_words, lambda *state: rank_windows(open_window_counts(*state))),
    (jobs.sessions_job, jobs.stream_producer_sessions, open_sessions),
])
def test_windows_close_once_across_a_restart(spark, small, tmp_path, job, whole, still_open):
    out = _replay_in_two_runs(spark, small, tmp_path, *LINES, job)
    expected = whole(spark, small)
    closed = spark.read.parquet(out).select(*expected.columns)
    got = closed.unionByName(still_open(spark, str(tmp_path / "ckpt")))
    assert not closed.isEmpty() and diff(got.collect(), expected.collect()) == ""


def test_frequent_words_are_expanded_in_pieces(spark, tmp_path):
    (tmp_path / "in").mkdir()
    _drop(tmp_path / "in", "1.txt", "so so very so\n" * 40_000, time.time() - 100)
    run(start(per_record_counts(read_line_stream(spark, str(tmp_path / "in"))), str(tmp_path / "c"), path=str(tmp_path / "out")))
    counts = spark.read.parquet(str(tmp_path / "out")).groupBy("word").agg(
        F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n")).collect()
    assert sorted(map(tuple, counts)) == [("so", 120_000, 120_000, 1, 120_000), ("very", 40_000, 40_000, 1, 40_000)]


def test_mail_ingest_restart_has_each_record_once(spark, small, tmp_path):
    out = _replay_in_two_runs(spark, small, tmp_path, "mail_archive", "archived_at", jobs.ingest_job)
    got = spark.read.parquet(out)
    expected = spark.read.parquet(os.path.join(small, "mail_archive.parquet")).distinct()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_reply_graph_restart_matches_batch(spark, small, tmp_path):
    from missive.plans.replies import reply_graph_all

    out = _replay_in_two_runs(spark, small, tmp_path, "mail_archive", "archived_at",
                              jobs.reply_graph_job)
    got = (read_batches(spark, out, "replier string, author string, n_replies long")
           .groupBy("replier", "author").agg(F.sum("n_replies").alias("n")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, reply_graph_all(spark, small).collect()))


def test_dedup_lines_restart_emits_each_line_once(spark, small, tmp_path):
    out = _replay_in_two_runs(spark, small, tmp_path, "line_stream", "arrived_at",
                              jobs.dedup_lines_job)
    got = spark.read.parquet(out)
    assert got.count() == got.select("line_seq").distinct().count()
    source = spark.read.parquet(os.path.join(small, "line_stream.parquet"))
    assert got.count() == source.select("line_seq").distinct().count()


def test_archive_parse_restart_does_not_re_emit_files(spark, tmp_path):
    # Made-up archive files landing in two runs.
    def rec(i):
        return "#|#".join([f"id{i}", "2015-01-01-00:00:00", f"u{i}@x", "s", "b", "null"])

    folder = tmp_path / "tables" / "archive_files.parquet"
    folder.mkdir(parents=True)
    batches = [[("a1", 101, rec(1) + "##//##x#|#y##//##" + rec(2))],
               [("a2", 102, rec(3) + "##//##")],
               [("a3", 103, "\n##//##" + rec(4))]]
    stamp = time.time() - 100
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def land(i):
        path = str(folder / f"part-{i}.parquet")
        spark.createDataFrame(batches[i], "archive_name string, list_id long, payload string") \
            .toPandas().to_parquet(path)
        os.utime(path, (stamp + i, stamp + i))

    land(0)
    land(1)
    run(jobs.archive_parse_job(spark, str(tmp_path / "tables"), out, ckpt))
    land(2)
    run(jobs.archive_parse_job(spark, str(tmp_path / "tables"), out, ckpt))
    records = spark.read.parquet(f"{out}/records")
    assert sorted((r.archive_name, r.record_no, r.message_id) for r in records.collect()) == [
        ("a1", 1, "id1"), ("a1", 3, "id2"), ("a2", 1, "id3"), ("a3", 2, "id4")]
    rejects = spark.read.parquet(f"{out}/rejects")
    assert [(r.archive_name, r.record_no, r.n_fields) for r in rejects.collect()] == [("a1", 2, 2)]


def test_socket_source_builds_without_connecting(spark):
    # Building the reader opens no connection; only starting a query would.
    lines = read_line_stream(spark, fmt="socket", host="localhost", port="9999")
    assert lines.isStreaming and lines.columns == ["value"]


def test_clock_running_ahead_does_not_close_windows(spark, tmp_path):
    # Made-up lines: "bravo" comes from a producer clock three hours ahead;
    # "charlie" arrives in a later batch 55 minutes after it was written and
    # must still be counted in its window.
    import datetime as dt

    import pandas as pd

    folder = tmp_path / "tables" / "line_stream.parquet"
    folder.mkdir(parents=True)
    t = dt.datetime(2016, 6, 6, 10, 0)
    batches = [
        [(1, "p1", t, t, "alpha"), (2, "p2", t + dt.timedelta(hours=3), t, "bravo")],
        [(3, "p1", t - dt.timedelta(minutes=50), t + dt.timedelta(minutes=5), "charlie")],
    ]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stamp = time.time() - 100
    for i, rows in enumerate(batches):
        path = str(folder / f"part-{i}.parquet")
        pd.DataFrame(rows, columns=["line_seq", "producer", "event_time", "arrived_at", "value"]) \
            .to_parquet(path, coerce_timestamps="us")
        os.utime(path, (stamp + i, stamp + i))
        run(jobs.windowed_job(spark, str(tmp_path / "tables"), out, ckpt))
    got = (read_batches(spark, out, "window_start timestamp_ntz, word string, n long")
           .groupBy("window_start", "word").agg(F.max("n").alias("n")))
    assert sorted((r.word, r.window_start, r.n) for r in got.collect()) == [
        ("alpha", t, 1), ("bravo", t + dt.timedelta(hours=3), 1),
        ("charlie", dt.datetime(2016, 6, 6, 9, 10), 1)]


def _land_mails(spark, tables, rows):
    # Made-up mails: (message_id, reply_to, list_id, microseconds after the start).
    begin = dt.datetime(2015, 1, 1)
    rows = [(m, "2015-01-01-00:00:00", f"{m}@example.org", "s", "b", to, on, begin + dt.timedelta(microseconds=at)) for m, to, on, at in rows]
    schema = ("message_id string, sent_at string, sender string, subject string, body string, reply_to string, "
              "list_id long, archived_at timestamp_ntz")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tables}/mail_archive.parquet")


def test_reply_graph_state_holds_each_mail_once(spark, tmp_path):
    _land_mails(spark, tmp_path, [("p", "null", 1, 0)] + [(f"r{i}", "p", 1, i) for i in range(1, 100)])
    query = jobs.reply_graph_job(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == 100 + 99
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])


def test_alerts_over_several_runs(spark, tmp_path):
    day = 86_400_000_000
    runs = [[("early", "null", 1, 0), ("answered", "null", 1, 5), ("again", "null", 2, 7), ("again", "null", 1, 7), ("r0", "answered", 1, day), ("r1", "ahead", 1, day)],
            [("ahead", "null", 1, 2 * day), ("r2", "early", 1, 7 * day), ("tick", "null", 3, 7 * day + 8)],
            [("again", "null", 1, 8 * day), ("r3", "again", 1, 8 * day), ("late", "null", 1, 8 * day)],
            [("r4", "late", 1, 15 * day + 1), ("r5", "again", 1, 16 * day)]]
    found = []
    for rows in runs:
        _land_mails(spark, tmp_path, rows)
        jobs.unanswered_alerts_job(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        alerts = spark.read.parquet(str(tmp_path / "out")).collect()
        found.append(sorted((r.message_id, r.list_id, (r.due_at - r.opened_at).days) for r in alerts))
    again, late, tick = ("again", 1, 7), ("late", 1, 7), ("tick", 3, 7)
    # The second run ends a microsecond after "again" is due.
    assert found == [[], [again], [again], [again, late, tick]]
