"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame.  All but
the last return documents with the columns they came with.  Their tables are
written between stages, so that a lost executor repeats part of one stage only.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>
"""

from __future__ import annotations

import functools
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.llm import jobs, languages
from missive.llm.equal_texts import add_digests, equal_texts
from missive.llm.mixing import mixed_documents
from missive.llm.packing import pack_texts
from missive.llm.similar_texts import similar_texts
from missive.llm.tokens import tokenizer_path
from missive.llm.work import store
from missive.session import build_session
from missive.sources.tables import read_table

# Below this probability of the likeliest language, a text counts as in none.
LEAST_SCORE = 0.3


# What the operators read of a document.
READ = ("doc_id", "text", "lang", "source")


def keeps_columns(stage):
    """A stage whose result has all columns of its input, whatever they are called.

    The operators add columns of their own on the way.  So the columns that they
    don't read travel as one, and none of them can meet another of its name.
    """
    @functools.wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        rest = [name for name in docs.columns if name not in READ]
        if not rest:
            return stage(spark, docs, tables_dir)
        quoted = {name: f"`{name.replace('`', '``')}`" for name in rest}
        packed = docs.select(*(name for name in READ if name in docs.columns), F.struct(*quoted.values()).alias("other_columns"))
        return stage(spark, packed, tables_dir).select(
            *(F.col(f"other_columns.{quoted[name]}").alias(name) if name in quoted else name for name in docs.columns))
    return kept


@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or with no likely language.

    If no document has a language to learn from, all with letters stay.
    """
    network = languages.fit_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = languages.predict_languages(docs, network)
    return labelled.where(F.col("lang_pred") != languages.UNDETERMINED).where(F.col("score") >= LEAST_SCORE).select(*docs.columns)


@keeps_columns
def drop_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, keep one row, with the largest doc_id."""
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("number")
    kept = (equal_texts(docs, seen=jobs.older_half(docs)).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select("digest", number))
    # Repeated rows are merged before the join, so that any number of them is one row a task.
    return (add_digests(docs).select("*", number).dropDuplicates(["digest", "number"])
            .join(kept, ["digest", "number"], "left_semi").select(*docs.columns))


@keeps_columns
def drop_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep one row, with the smallest doc_id.

    Rows without doc_id stand behind all others, in an order that their texts give.
    """
    behind = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    numbered = docs.withColumn("number", F.coalesce(F.col("doc_id").cast("long"), behind))
    kept = (similar_texts(numbered.select(F.col("number").alias("doc_id"), "text")).where("doc_id = component_id")
            .select(F.col("doc_id").alias("number")))
    return numbered.join(kept, "number", "left_semi").dropDuplicates(["number", "text"]).select(*docs.columns)


@keeps_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources come near their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4096 tokens."""
    return pack_texts(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("equal_texts", drop_equal_texts),
    ("similar_texts", drop_similar_texts),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
