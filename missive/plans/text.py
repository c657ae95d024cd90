"""Word jobs over plain text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.functions.text import explode_words
from missive.operators import sketches
from missive.operators import words as ops
from missive.sources.tables import TEXT_LINES, read_table


def _lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_LINES).select(*columns)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all text lines."""
    return ops.word_count(_lines(spark, tables_dir, "value"))


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.bigram_count(_lines(spark, tables_dir, "value"))


def doc_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.doc_word_stats(_lines(spark, tables_dir, "doc_name", "value"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary size of all lines."""
    words = explode_words(_lines(spark, tables_dir, "value"))
    return sketches.approx_distinct(words, "word", out="n_words_est")


def heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words above 0.1% of all occurrences, from mergeable bounded summaries."""
    words = explode_words(_lines(spark, tables_dir, "value"))
    return sketches.heavy_hitters(words, support=0.001, error=0.0005)
