"""Topic label jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.operators import labels as ops
from missive.sources.tables import MAIL_LABELS, read_table


def resolve_mail_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.resolve_labels(read_table(spark, tables_dir, MAIL_LABELS))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.annotator_agreement(read_table(spark, tables_dir, MAIL_LABELS))
