"""Word counts over unbounded line streams.

* ``running_counts``: a stateful count per word in update mode; each
  micro-batch emits the words whose count changed, with the new total.
  State lives in the state store and never expires.
* ``per_record_counts``: the emission of the original stream job, one
  (word, n) per occurrence.  Each partition of a micro-batch first
  counts its words (a bounded, vectorised pre-aggregation, so a hot word
  moves as one row per partition), then a per-word state of one long
  turns k new occurrences into the range old+1 .. old+k.  Ranges are cut into
  pieces, which are dealt over the tasks and expanded by the JVM.
* windowed counts by event time, tumbling or sliding, with a watermark
  that closes windows and drops their state.
* ``top_words``: the most frequent words of each closed window.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from missive.functions.text import words
from missive.streaming.common import to_instant, to_wall_clock

# A line counts in event-time windows unless it was written more than this
# long before it arrived.
LATE_AFTER = "1 hour"
# How far a producer clock may run ahead of the arrival clock before its
# lines could close windows early; added to the lateness bound to give the
# watermark delay.
CLOCK_SKEW = "10 minutes"
# Occurrences of a word that are expanded at once.
PIECE = 50_000


def running_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Running count per word (update mode)."""
    return (lines.select(F.explode(words(column)).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def stream_word_count(lines: DataFrame, per_record: bool = False,
                      column: str = "value") -> DataFrame:
    """Running word counts of a line stream.

    By default one row per changed word per micro-batch (update mode); with
    ``per_record`` one row per occurrence carrying the count so far (append
    mode), the emission of the original stream job.
    """
    if per_record:
        return per_record_counts(lines, column)
    return running_counts(lines, column)


def distinct_lines(lines: DataFrame, key: str = "line_seq") -> DataFrame:
    """Drop redelivered lines: one row per key, whenever copies arrive."""
    return lines.dropDuplicates([key])


def per_record_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """One (word, n) row per word occurrence, n its running count (append mode)."""

    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype="int64")
        for batch in batches:
            total = total.add(batch["word"].value_counts(), fill_value=0)
        yield pd.DataFrame({"word": total.index.astype(str),
                            "k": total.to_numpy(dtype="int64")})

    def advance(key, chunks, state):
        seen = state.get[0] if state.exists else 0
        added = 0
        for chunk in chunks:
            added += int(chunk["k"].sum())
        state.update((seen + added,))
        first = pd.Series(range(seen + 1, seen + added + 1, PIECE), dtype="int64")
        yield pd.DataFrame({"word": key[0], "first": first, "last": (first + PIECE - 1).clip(upper=seen + added)})

    partial = (lines.select(F.explode(words(column)).alias("word"))
               .mapInPandas(count_partition, "word string, k long"))
    ranges = partial.groupBy("word").applyInPandasWithState(
        advance, "word string, first long, last long", "n long", "append",
        GroupStateTimeout.NoTimeout)
    # Rows of a state function can't be shuffled as they are; a computed column makes them rows of Spark's own.
    return (ranges.select("word", "first", (F.col("last") - F.col("first")).alias("more"))
            .repartition("word", "first")
            .select("word", F.explode(F.sequence("first", F.col("first") + F.col("more"))).alias("n")))


def on_time_lines(lines: DataFrame, late_after: str = LATE_AFTER,
                  clock_skew: str = CLOCK_SKEW) -> DataFrame:
    """Lines no more than ``late_after`` behind their arrival, once each.

    Adds ``ts``, the event time as an instant, with a watermark of
    ``late_after + clock_skew``.  Lines are read in arrival order, so a line
    that counts is never older than the latest arrival minus ``late_after``;
    the watermark is fed only by lines whose event time is at most
    ``clock_skew`` ahead of their arrival, which keeps it behind every line
    still to come.  Lines from a clock running further ahead travel through
    a branch without a watermark: they are counted but cannot close windows
    early, so no assumption about producer clocks is needed.
    """
    on_time = lines.where(F.col("event_time") >= F.col("arrived_at") - F.expr(
        f"INTERVAL {late_after}")).withColumn("ts", to_instant("event_time"))
    ahead = F.col("event_time") > F.col("arrived_at") + F.expr(f"INTERVAL {clock_skew}")
    delay = f"{_minutes(late_after) + _minutes(clock_skew)} minutes"
    paced = on_time.where(~ahead).withWatermark("ts", delay)
    return paced.unionByName(on_time.where(ahead)).dropDuplicates(["line_seq", "ts"])


def _minutes(text: str) -> int:
    amount, unit = text.split()
    return int(amount) * (60 if unit.startswith("hour") else 1)


def windowed_counts(lines: DataFrame, length: str = "10 minutes",
                    slide: str | None = None, column: str = "value") -> DataFrame:
    """Word counts per event-time window (epoch-aligned), late lines excluded."""
    timed = on_time_lines(lines)
    window = F.window("ts", length, slide) if slide else F.window("ts", length)
    return (timed.select("ts", F.explode(words(column)).alias("word"))
            .groupBy(window.alias("window"), "word").agg(F.count("*").alias("n"))
            .select(to_wall_clock("window.start").alias("window_start"), "word", "n"))


def rank_windows(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent words of each window (ties by word)."""
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "word", "n"))


def top_words_sink(out_dir: str, k: int = 3):
    """foreachBatch function ranking the windows closed in each batch.

    Used with ``windowed_counts`` in append mode, where a window's rows are
    emitted once, when the watermark closes it.
    """
    root = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        rank_windows(batch, k).write.mode("overwrite").parquet(
            f"{root}/batch_id={batch_id:09d}")

    return write


def open_window_counts(spark, checkpoint_dir: str) -> DataFrame:
    """Window counts still held in a windowed-count query's checkpointed state.

    In append mode a window is emitted once the watermark closes it; after a
    finite input has been consumed, the windows still open are in the state
    store, which Spark's state data source reads from the checkpoint.
    """
    operators = (spark.read.format("state-metadata").load(checkpoint_dir)
                 .where(F.col("operatorName") == "stateStoreSave")
                 .select("operatorId").collect())
    if not operators:
        raise ValueError(f"no aggregation state in {checkpoint_dir}")
    state = (spark.read.format("statestore")
             .option("operatorId", operators[0]["operatorId"]).load(checkpoint_dir))
    return state.select(to_wall_clock("key.window.start").alias("window_start"),
                        F.col("key.word").alias("word"), F.col("value.count").alias("n"))
