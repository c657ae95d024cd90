"""Jobs about the people behind the mails: identities and publishing without addresses."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from missive.operators import people
from missive.sources.tables import MAIL_ARCHIVE, MAILING_LISTS, read_table

# Session setting with the secret that pseudonyms depend on.
SECRET_SETTING = "spark.missive.pseudonyms.secret"


def sender_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a sender with the person it belongs to."""
    return people.sender_identities(read_table(spark, tables_dir, MAIL_ARCHIVE))


def public_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public lists' mails with a pseudonym for every email address.

    Set spark.missive.pseudonyms.secret to get the same pseudonyms in every
    run.  Without it each run draws a secret of its own.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return people.public_archive(read_table(spark, tables_dir, MAIL_ARCHIVE),
                                 read_table(spark, tables_dir, MAILING_LISTS), secret)
