"""Streaming jobs over table folders, run until the input is consumed.

Each ``*_job`` function starts its stream over ``<tables_dir>/<table>``
(files arriving there become new micro-batches), writes to ``out_dir``
with state and progress checkpointed in ``checkpoint_dir``, and returns
the running query; calling it again with the same folders resumes where
the previous run stopped.  The functions of (spark, tables_dir) run one
replay with ``availableNow`` into a fresh folder under the session's work
root and return the job's final result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from missive.operators.models import fit_record_labeller
from missive.session import fresh_dir
from missive.sources.tables import (ARCHIVE_FILES, LINE_STREAM, MAIL_ARCHIVE, MAIL_LABELS,
                                    read_table, read_table_stream)
from missive.streaming import alerts
from missive.streaming import lines as line_ops
from missive.streaming import mails as mail_ops
from missive.streaming import words as word_ops
from missive.streaming.common import read_batches, run, start, state_on_disk, write_updates


def _latest(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    # Counts only grow, so the latest value of a key is its largest.
    return updates.groupBy(*keys).agg(F.max(value).alias(value))


# Word counts -------------------------------------------------------------

def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                   dedup: bool = False, **trigger) -> StreamingQuery:
    lines = read_table_stream(spark, tables_dir, LINE_STREAM)
    if dedup:
        lines = word_ops.distinct_lines(lines)
    return write_updates(word_ops.running_counts(lines), out_dir, checkpoint_dir, **trigger)


def per_record_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                   **trigger) -> StreamingQuery:
    lines = read_table_stream(spark, tables_dir, LINE_STREAM)
    return start(word_ops.per_record_counts(lines), checkpoint_dir, path=out_dir, **trigger)


def windowed_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                 length: str = "10 minutes", slide: str | None = None,
                 **trigger) -> StreamingQuery:
    lines = read_table_stream(spark, tables_dir, LINE_STREAM)
    counts = word_ops.windowed_counts(lines, length, slide)
    return write_updates(counts, out_dir, checkpoint_dir, **trigger)


def top_words_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                  k: int = 3, **trigger) -> StreamingQuery:
    """Top words of each ten-minute window, emitted once the window closes."""
    lines = read_table_stream(spark, tables_dir, LINE_STREAM)
    counts = word_ops.windowed_counts(lines, "10 minutes")
    return start(counts, checkpoint_dir, sink=word_ops.top_words_sink(out_dir, k),
                 output_mode="append", **trigger)


def _replay(spark: SparkSession, label: str, launch) -> str:
    work = fresh_dir(spark, label)
    run(launch(f"{work}/out", f"{work}/checkpoint"))
    return f"{work}/out"


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running counts after replaying the line stream."""
    out = _replay(spark, "stream-word-count",
                  lambda o, c: word_count_job(spark, tables_dir, o, c))
    return _latest(read_batches(spark, out, "word string, n long"), ["word"], "n")


def stream_word_count_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _replay(spark, "stream-word-count-dedup",
                  lambda o, c: word_count_job(spark, tables_dir, o, c, dedup=True))
    return _latest(read_batches(spark, out, "word string, n long"), ["word"], "n")


def stream_word_count_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _replay(spark, "stream-word-count-per-record",
                  lambda o, c: per_record_job(spark, tables_dir, o, c))
    return spark.read.schema("word string, n long").parquet(out)


def stream_windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _replay(spark, "stream-windowed-word-count",
                  lambda o, c: windowed_job(spark, tables_dir, o, c))
    updates = read_batches(spark, out, "window_start timestamp_ntz, word string, n long")
    return _latest(updates, ["window_start", "word"], "n")


def stream_sliding_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _replay(spark, "stream-sliding-word-count",
                  lambda o, c: windowed_job(spark, tables_dir, o, c, "1 hour", "15 minutes"))
    updates = read_batches(spark, out, "window_start timestamp_ntz, word string, n long")
    return _latest(updates, ["window_start", "word"], "n")


def stream_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three words per window over the whole replay.

    The job ranks each window once, when the watermark closes it.  A replay
    ends before its last windows close; those are ranked from the counts
    left in the checkpointed state.
    """
    work = fresh_dir(spark, "stream-top-words")
    run(top_words_job(spark, tables_dir, f"{work}/out", f"{work}/checkpoint"))
    schema = "window_start timestamp_ntz, rank int, word string, n long"
    closed = read_batches(spark, f"{work}/out", schema).drop("batch_id")
    still_open = word_ops.open_window_counts(spark, f"{work}/checkpoint")
    return closed.unionByName(word_ops.rank_windows(still_open, 3))


# Line hygiene ------------------------------------------------------------

def dedup_lines_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                    **trigger) -> StreamingQuery:
    lines = read_table_stream(spark, tables_dir, LINE_STREAM)
    return start(word_ops.distinct_lines(lines), checkpoint_dir, path=out_dir, **trigger)


def late_lines_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                   **trigger) -> StreamingQuery:
    lines = read_table_stream(spark, tables_dir, LINE_STREAM)
    return start(line_ops.late_lines(lines), checkpoint_dir, path=out_dir, **trigger)


def sessions_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                 **trigger) -> StreamingQuery:
    lines = read_table_stream(spark, tables_dir, LINE_STREAM)
    # Each task merges its lines to sessions before the shuffle, so that a busy
    # producer sends few rows.  A query keeps the settings it was started with.
    merge_early = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(merge_early)
    spark.conf.set(merge_early, "true")
    try:
        return write_updates(line_ops.producer_sessions(lines), out_dir, checkpoint_dir,
                             output_mode="append", **trigger)
    finally:
        spark.conf.set(merge_early, before)


def stream_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _replay(spark, "stream-dedup-lines",
                  lambda o, c: dedup_lines_job(spark, tables_dir, o, c))
    return spark.read.parquet(out)


def stream_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _replay(spark, "stream-late-lines",
                  lambda o, c: late_lines_job(spark, tables_dir, o, c))
    return spark.read.parquet(out)


def stream_producer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions closed during the replay plus those still open at its end."""
    work = fresh_dir(spark, "stream-producer-sessions")
    run(sessions_job(spark, tables_dir, f"{work}/out", f"{work}/checkpoint"))
    schema = ("producer string, session_start timestamp_ntz, session_end timestamp_ntz, "
              "n_lines long")
    closed = read_batches(spark, f"{work}/out", schema).drop("batch_id")
    return closed.unionByName(line_ops.open_sessions(spark, f"{work}/checkpoint"))


# Mail streams ------------------------------------------------------------

def ingest_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
               **trigger) -> StreamingQuery:
    mails = read_table_stream(spark, tables_dir, MAIL_ARCHIVE)
    return start(mail_ops.ingest(mails), checkpoint_dir, path=out_dir, **trigger)


def mail_count_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                   **trigger) -> StreamingQuery:
    mails = read_table_stream(spark, tables_dir, MAIL_ARCHIVE)
    return write_updates(mail_ops.monthly_counts(mails), out_dir, checkpoint_dir, **trigger)


def reply_graph_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                    **trigger) -> StreamingQuery:
    mails = read_table_stream(spark, tables_dir, MAIL_ARCHIVE)
    with state_on_disk(spark):
        return start(mail_ops.reply_pairs(mails), checkpoint_dir,
                     sink=mail_ops.edge_increments_sink(out_dir), **trigger)


def archive_parse_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                      **trigger) -> StreamingQuery:
    files = read_table_stream(spark, tables_dir, ARCHIVE_FILES)
    return start(files, checkpoint_dir,
                 sink=mail_ops.archive_sink(f"{out_dir}/records", f"{out_dir}/rejects"),
                 **trigger)


def unanswered_alerts_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                          **trigger) -> StreamingQuery:
    mails = read_table_stream(spark, tables_dir, MAIL_ARCHIVE)
    with state_on_disk(spark):
        return start(alerts.thread_openings(mails), checkpoint_dir, output_mode="update",
                     sink=alerts.alerts_sink(out_dir, f"{checkpoint_dir.rstrip('/')}/waiting"), **trigger)


def topic_labels_job(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                     model_path: str, **trigger) -> StreamingQuery:
    """Label the mails of landing archive files with the topic model saved at ``model_path``."""
    files = read_table_stream(spark, tables_dir, ARCHIVE_FILES)
    return start(files, checkpoint_dir, sink=mail_ops.topic_sink(model_path, out_dir), **trigger)


def stream_mail_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _replay(spark, "stream-mail-ingest", lambda o, c: ingest_job(spark, tables_dir, o, c))
    return spark.read.parquet(out)


def stream_mail_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _replay(spark, "stream-mail-count",
                  lambda o, c: mail_count_job(spark, tables_dir, o, c))
    updates = read_batches(spark, out, "month string, address string, n_mails long")
    return _latest(updates, ["month", "address"], "n_mails")


def stream_reply_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _replay(spark, "stream-reply-graph",
                  lambda o, c: reply_graph_job(spark, tables_dir, o, c))
    increments = read_batches(spark, out, "replier string, author string, n_replies long")
    return increments.groupBy("replier", "author").agg(F.sum("n_replies").alias("n_replies"))


def stream_archive_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _replay(spark, "stream-archive-parse",
                  lambda o, c: archive_parse_job(spark, tables_dir, o, c))
    schema = ("archive_name string, record_no long, message_id string, sent_at string, "
              "sender string, subject string, body string, reply_to string")
    return read_batches(spark, f"{out}/records", schema).drop("batch_id")


def stream_unanswered_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thread starts that got no reply within seven days, one alert each."""
    out = _replay(spark, "stream-unanswered-alerts",
                  lambda o, c: unanswered_alerts_job(spark, tables_dir, o, c))
    schema = "message_id string, list_id long, opened_at timestamp_ntz, due_at timestamp_ntz"
    return read_batches(spark, out, schema).drop("batch_id")


def stream_topic_labels(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """A topic for every mail of the archive files, by a model learned from the labelled mails."""
    model_path = model_path or fresh_dir(spark, "record-topic-model")
    fit_record_labeller(read_table(spark, tables_dir, MAIL_ARCHIVE), read_table(spark, tables_dir, MAIL_LABELS), model_path)
    out = _replay(spark, "stream-topic-labels",
                  lambda o, c: topic_labels_job(spark, tables_dir, o, c, model_path))
    return read_batches(spark, out, "archive_name string, record_no long, message_id string, category string").drop("batch_id")
