"""Word statistics of text lines (splitting tokenizer, no stop words)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.mail import is_blank
from missive.functions.text import explode_words, words


def count_words(words: DataFrame, column: str = "word") -> DataFrame:
    """Occurrences per word of a one-word-per-row table."""
    return words.groupBy(column).agg(F.count("*").alias("n"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of every word over all lines (repeated lines each count)."""
    return count_words(explode_words(lines, column))


def bigram_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of adjacent word pairs within a line (never across lines)."""
    w = words(column)
    pairs = F.arrays_zip(w.alias("first"), F.slice(w, 2, F.greatest(F.size(w), F.lit(1)))
                         .alias("second"))
    return (lines.select(F.explode(pairs).alias("p"))
            .select(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
            .where(F.col("second").isNotNull())
            .groupBy("first", "second").agg(F.count("*").alias("n")))


def doc_word_stats(lines: DataFrame, doc: str = "doc_name", column: str = "value") -> DataFrame:
    """Per document: lines, blank lines, word occurrences and distinct words."""
    per_line = (lines.groupBy(doc)
                .agg(F.count("*").alias("n_lines"), F.count_if(is_blank(column)).alias("n_blank")))
    per_word = (explode_words(lines, column, keep=[doc])
                .groupBy(doc, "word").agg(F.count("*").alias("c"))
                .groupBy(doc).agg(F.sum("c").alias("n_words"), F.count("*").alias("n_distinct")))
    zero = F.lit(0).cast("bigint")
    return (per_line.join(per_word, doc, "left")
            .select(doc, "n_lines", "n_blank", F.coalesce("n_words", zero).alias("n_words"),
                    F.coalesce("n_distinct", zero).alias("n_distinct")))
