"""Intermediate tables in the work folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from missive.session import fresh_dir


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the work root and read it back.

    This cuts the lineage, so a lost executor repeats one step only, and it
    gives joins plain inputs whose large partitions Spark can split.  The
    folders stay until the work root is emptied, as results are lazy and may
    still read them.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
