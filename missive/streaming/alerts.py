"""Alerts for thread starts that nobody answers in time.

A running aggregate keeps for each message id when it was opened, on which list, and
when its first reply came.  State stays for good, as a reply may be archived before
its start and a start may be archived again after its alert.

Every micro-batch gives the ids that changed.  Starts that are not due yet wait in a
small table beside the checkpoint, one folder a batch, together with the newest archive
time so far.  A start gets its alert in the batch in which the stream passes its due time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.mail import is_reply
from missive.streaming.common import to_instant, to_wall_clock

_US = timedelta(microseconds=1)


def thread_openings(mails: DataFrame) -> DataFrame:
    """Per message id: ``opened`` (at, list_id), ``replied``, the first reply, and ``newest`` (update mode).

    Times are microseconds since the epoch.  Replies count for the mail they answer.
    """
    at, reply = F.unix_micros(to_instant("archived_at")), is_reply("reply_to")
    rows = mails.select(F.when(reply, F.col("reply_to")).otherwise(F.col("message_id")).alias("message_id"),
                        F.when(~reply, F.struct(at.alias("at"), F.col("list_id"))).alias("start"),
                        F.when(reply, at).alias("reply"), at.alias("at"))
    return (rows.groupBy("message_id")
            .agg(F.min("start").alias("opened"), F.min("reply").alias("replied"), F.max("at").alias("newest")))


def alerts_sink(out_dir: str, waiting_dir: str, after: timedelta = timedelta(days=7)):
    """foreachBatch function writing alerts for starts without a reply within ``after``.

    Takes the changed rows of :func:`thread_openings` and writes message_id, list_id,
    opened_at and due_at.  Each start gives one alert at most, when the stream has
    passed its due time; a later reply doesn't take it back.  The stream has to come
    in the order of archived_at: a start that arrives after its due time gets no alert.
    A batch reads what the one before it left in ``waiting_dir``, so it can be repeated.
    """
    out, waiting = out_dir.rstrip("/"), waiting_dir.rstrip("/")
    due = F.col("opened.at") + after // _US
    wall = lambda micros: to_wall_clock(F.timestamp_micros(micros))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, changed = batch.sparkSession, batch.persist()
        try:
            starts, passed, now = changed.drop("newest"), None, changed.select(F.max("newest")).first()[0]
            if batch_id > 0:
                before = f"batch_id={batch_id - 1:09d}"
                passed = spark.read.schema("passed long").parquet(f"{waiting}/clock/{before}").first()[0]
                kept = spark.read.schema(starts.schema).parquet(f"{waiting}/starts/{before}")
                starts = starts.unionByName(kept.join(changed, "message_id", "left_anti"))
            now = max((t for t in (passed, now) if t is not None), default=None)
            unanswered = starts.where(F.col("opened").isNotNull() & (F.col("replied").isNull() | (F.col("replied") > due)))
            clock = F.lit(now).cast("long")
            # Starts that were due before the last batch ended have had their alert.
            alerts = unanswered.where((due < clock) & (due >= passed if passed is not None else F.lit(True)))
            folder = f"batch_id={batch_id:09d}"
            (alerts.select("message_id", "opened.list_id", wall(F.col("opened.at")).alias("opened_at"), wall(due).alias("due_at"))
             .write.mode("overwrite").parquet(f"{out}/{folder}"))
            unanswered.where(due >= clock).write.mode("overwrite").parquet(f"{waiting}/starts/{folder}")
            spark.range(1).select(clock.alias("passed")).write.mode("overwrite").parquet(f"{waiting}/clock/{folder}")
        finally:
            changed.unpersist()

    return write
