"""Line-stream hygiene and activity: redeliveries, late lines, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.streaming.common import to_wall_clock
from missive.streaming.words import LATE_AFTER, on_time_lines

# Silence that ends a producer's session.
SESSION_GAP_MICROS = 5 * 60 * 1_000_000


def late_lines(lines: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Lines written more than ``late_after`` before they arrived, once each.

    The lateness filter runs before deduplication, so only late lines'
    keys are kept in state.
    """
    late = lines.where(F.col("event_time") < F.col("arrived_at") - F.expr(f"INTERVAL {late_after}"))
    return (late.dropDuplicates(["line_seq"])
            .select("line_seq", "producer", "event_time", "arrived_at",
                    F.timestamp_diff("SECOND", F.col("event_time"), F.col("arrived_at"))
                    .alias("lateness_s")))


def producer_sessions(lines: DataFrame) -> DataFrame:
    """Closed sessions per producer (append mode).

    Lines less than five minutes apart share a session.  Spark's session
    windows merge events exactly one gap apart, so the gap is set one
    microsecond short and the end is moved back by that microsecond.
    """
    gap = f"{SESSION_GAP_MICROS - 1} microseconds"
    timed = on_time_lines(lines)
    return (timed.groupBy("producer", F.session_window("ts", gap).alias("s"))
            .agg(F.count("*").alias("n_lines"))
            .select("producer",
                    to_wall_clock("s.start").alias("session_start"),
                    F.timestamp_add("MICROSECOND", F.lit(1), to_wall_clock("s.end"))
                    .alias("session_end"),
                    "n_lines"))


def open_sessions(spark, checkpoint_dir: str) -> DataFrame:
    """Sessions still open in a session-window query's checkpointed state.

    Append mode emits a session once the watermark closes it; when a finite
    input has been consumed, the sessions that were still open sit in the
    state store.  Spark's state data source reads them from the checkpoint.
    """
    operators = (spark.read.format("state-metadata").load(checkpoint_dir)
                 .where(F.col("operatorName").contains("session"))
                 .select("operatorId").collect())
    if not operators:
        raise ValueError(f"no session window state in {checkpoint_dir}")
    state = (spark.read.format("statestore")
             .option("operatorId", operators[0]["operatorId"]).load(checkpoint_dir))
    return state.select(
        F.col("value.producer").alias("producer"),
        to_wall_clock("value.session_window.start").alias("session_start"),
        F.timestamp_add("MICROSECOND", F.lit(1), to_wall_clock("value.session_window.end"))
        .alias("session_end"),
        F.col("value.count").alias("n_lines"))
