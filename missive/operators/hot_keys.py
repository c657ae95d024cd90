"""Joining a group's aggregate back to its rows, for groups of any size.

Adaptive execution splits a skewed join only if both sides come straight from
a shuffle.  A join of rows with an aggregate over the same key has one side
that doesn't, so the rows of a frequent key would all meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts that the rows of one key are dealt into; a power of two.
PARTS = 64


def with_group_value(rows: DataFrame, key: str, deal_by: str, partial: Column,
                     merge, out: str) -> DataFrame:
    """Add an aggregate over all rows with the same ``key`` to each of them.

    The rows of a key are dealt into parts by a hash of ``deal_by``, aggregated
    by part (``partial``), and the parts' values are merged (``merge``, such as
    ``F.sum``).  Rows and values then meet by key and part.  A key has no more
    values than rows, and at most PARTS.  Rows whose key is null are dropped.
    """
    rows = rows.withColumn("_part", F.xxhash64(deal_by).bitwiseAND(F.lit(PARTS - 1)))
    values = rows.groupBy(key, "_part").agg(partial.alias("_value"))
    values = values.select(key, "_part", merge("_value").over(Window.partitionBy(key)).alias(out))
    return rows.join(values, [key, "_part"]).drop("_part")
