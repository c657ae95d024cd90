"""Term jobs over mail texts: TF-IDF and its relatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.operators import search
from missive.operators import terms as ops
from missive.sources.tables import MAIL_ARCHIVE, read_table


# What moderators look for most.
PHRASES = ("Errors on master", "maybe run the tests")


def _mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MAIL_ARCHIVE)


def _texts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return _mails(spark, tables_dir).select(*columns)


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of every (message_id, term) of the mails' own texts."""
    return ops.tf_idf(_mails(spark, tables_dir))


def mail_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.term_frequency(ops.mail_terms(_texts(spark, tables_dir, "message_id", "body")))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    tf = ops.term_frequency(ops.mail_terms(_texts(spark, tables_dir, "message_id", "body")))
    n_docs = ops.corpus_size(_mails(spark, tables_dir))
    return ops.document_frequency(tf).select("term", "df", n_docs.alias("n_docs"))


def term_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.term_index(_texts(spark, tables_dir, "message_id", "body"))


def term_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index in blocks of bounded size."""
    return ops.term_postings(_texts(spark, tables_dir, "message_id", "body"))


def top_terms_per_mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_terms_per_mail(tf_idf(spark, tables_dir), 5)


def top_terms_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_terms_per_month(
        _texts(spark, tables_dir, "message_id", "body", "archived_at"), 20)


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.vocabulary_growth(_texts(spark, tables_dir, "message_id", "body", "archived_at"))


def search_mails(spark: SparkSession, tables_dir: str, phrases: tuple[str, ...] = PHRASES, k: int = 10) -> DataFrame:
    """The mails that match each search phrase best."""
    return search.search_mails(_mails(spark, tables_dir), phrases, k)
