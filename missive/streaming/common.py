"""Shared pieces of the streaming jobs: sinks, triggers and time columns.

Result sinks follow one rule: every micro-batch writes to its own folder
``batch_id=<n>`` with overwrite, so a batch replayed after a failure
replaces its own output instead of duplicating it.  Together with the
checkpointed source offsets and state this makes each job's output
exactly-once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# The epoch as a wall-clock literal, free of any session time zone.
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_instant(ntz: Column | str) -> Column:
    """A wall-clock (timestamp_ntz, UTC) column as an instant (timestamp).

    Event-time watermarks need instants.  The conversion goes through
    microseconds since the epoch, so it does not depend on the session
    time zone.
    """
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c))


def to_wall_clock(instant: Column | str) -> Column:
    """An instant back to the UTC wall clock (timestamp_ntz)."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH))


# State that grows with the archive lies on disk, with a bound on the memory for all of
# an executor's stores; the default store keeps every row in the Java heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk; a query keeps the settings it was started with."""
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    for name, value in _STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def batch_folder_writer(out_dir: str):
    """foreachBatch function writing each batch to ``out_dir/batch_id=<n>``."""
    root = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id:09d}")

    return write


def start(df: DataFrame, checkpoint_dir: str, *, sink=None, path: str | None = None,
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint, writing through ``sink`` or to ``path``.

    ``available_now`` processes everything present and stops, the mode for
    scheduled runs and replays; otherwise ``processing_time`` sets the
    interval of a continuously running query.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", path).start()


def write_updates(df: DataFrame, out_dir: str, checkpoint_dir: str,
                  output_mode: str = "update", **trigger) -> StreamingQuery:
    """Write every micro-batch's rows (changed counts in update mode) to its own folder."""
    return start(df, checkpoint_dir, sink=batch_folder_writer(out_dir),
                 output_mode=output_mode, **trigger)


def run(query: StreamingQuery) -> None:
    """Wait for a query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All batch folders of a sink, with their ``batch_id``."""
    return (spark.read.schema(f"{schema}, batch_id long")
            .option("basePath", out_dir).parquet(f"{out_dir.rstrip('/')}/batch_id=*"))
