"""Readers for the archive's parquet tables, batch and streaming.

A table lives at ``<folder>/<name>.parquet`` (one file or a folder of
files).  Reading it through ``spark.read.parquet`` gives Catalyst column
pruning and filter pushdown into the scan; callers select only the
columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MAIL_ARCHIVE = "mail_archive"
ARCHIVE_FILES = "archive_files"
TEXT_LINES = "text_lines"
LINE_STREAM = "line_stream"
MAIL_LABELS = "mail_labels"
MAILING_LISTS = "mailing_lists"

# The six fields of an archive record, in archive order.
RECORD_FIELDS = ("message_id", "sent_at", "sender", "subject", "body", "reply_to")
MAIL_COLUMNS = RECORD_FIELDS + ("list_id", "archived_at")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(path: str) -> str:
    """Path for the file stream source.

    The file source watches a folder; a single file is turned into a glob
    that matches only itself so that it can be replayed as a stream.
    """
    import os

    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of arriving parquet files.

    New files dropped into ``<folder>/<name>.parquet`` become new
    micro-batches.  The schema is taken from the files present now, as the
    file source requires a fixed schema.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))
