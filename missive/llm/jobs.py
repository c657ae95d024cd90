"""The operators applied to the tables of a folder, one function a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.llm import languages, mixing
from missive.llm.chats import render_chats
from missive.llm.chosen_paths import near_copies as connect_near_copies
from missive.llm.equal_texts import equal_texts
from missive.llm.main_text import main_texts
from missive.llm.packing import pack_texts
from missive.llm.quality import judge_quality
from missive.llm.repeated_lines import remove_repeated_lines
from missive.llm.similar_texts import similar_texts
from missive.llm.token_files import read_token_files, write_token_files
from missive.llm.tokens import tokenizer_path
from missive.session import fresh_dir
from missive.sources.tables import read_table


def older_half(docs: DataFrame):
    """A condition on doc_id that holds for the lower half of its range, the texts seen first."""
    middle = docs.agg(F.avg("doc_id")).first()[0]
    return F.col("doc_id") <= F.lit(middle)


def repeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of all equal texts stays: the one with the largest doc_id."""
    docs = read_table(spark, tables_dir, "documents")
    return (equal_texts(docs, seen=older_half(docs))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest doc_id."""
    return similar_texts(read_table(spark, tables_dir, "documents"))


def kept_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of closer copies, by three-word shingles, and whether it is the one to keep."""
    return connect_near_copies(read_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list them from these, with a checksum of their ids."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_path())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    return mixing.words_taken(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = languages.fit_languages(docs.where(~held_out))
    return (languages.predict_languages(docs.select("doc_id", "text"), network)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens, with a checksum of their ids."""
    return (pack_texts(read_table(spark, tables_dir, "documents"), tokenizer_path())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and the learned verdict for every document."""
    return (judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that no longer one continues, rendered for training."""
    return render_chats(read_table(spark, tables_dir, "conversations"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document has."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
