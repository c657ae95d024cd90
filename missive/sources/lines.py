"""Text lines, bounded and unbounded.

Word counts read a ``value`` string column.  In batch it comes from a
table column, text files or in-memory literals; as a stream it comes from
any streaming source, text files by default.  A socket source (host and
port options) passes straight through to Spark for interactive use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, source: str | Iterable[str]) -> DataFrame:
    """Lines of text files (a path) or of literal strings, as ``value``."""
    if isinstance(source, str):
        return spark.read.text(source)
    return spark.createDataFrame([(line,) for line in source], "value string")


def read_line_stream(spark: SparkSession, path: str | None = None, fmt: str = "text",
                     **options: str) -> DataFrame:
    """Lines arriving in a folder (or through another source) as a stream."""
    reader = spark.readStream.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path) if path is not None else reader.load()
