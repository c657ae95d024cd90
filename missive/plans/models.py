"""Learned jobs: topic classification, clustering, topic model, reply odds,
and near-duplicate grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.operators import duplicates, models
from missive.session import fresh_dir
from missive.sources.tables import MAIL_ARCHIVE, MAIL_LABELS, read_table


def _mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MAIL_ARCHIVE)


def mail_topic_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """A topic for every mail; the fitted model is saved at ``model_path`` or under the work folder."""
    return models.topic_classifier(_mails(spark, tables_dir),
                                   read_table(spark, tables_dir, MAIL_LABELS),
                                   model_path=model_path or fresh_dir(spark, "mail-topic-model"))


def mail_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.kmeans_clusters(_mails(spark, tables_dir))


def mail_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.topic_mixtures(_mails(spark, tables_dir))


def reply_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.reply_prediction(_mails(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.near_duplicate_groups(_mails(spark, tables_dir))
