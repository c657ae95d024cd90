"""Writers: result tables and the tuple-text form of printed results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tuple_text(df: DataFrame, columns: list[str] | None = None, out: str = "line") -> DataFrame:
    """Render each row as '(a,b,c)', nulls written as the letters null.

    No quoting or escaping, which is the printed form the original jobs
    produce; it is meant for reading, not for parsing back.
    """
    columns = columns or df.columns
    parts: list[Column] = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias(out))


def write_tuples(df: DataFrame, path: str, columns: list[str] | None = None,
                 mode: str = "overwrite") -> None:
    """Write rows as tuple text lines into a folder of text files."""
    tuple_text(df, columns).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a result as a parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
