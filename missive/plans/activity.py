"""Monthly activity of senders and lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.functions.mail import address_of, calendar_month, sent_time
from missive.operators import builds
from missive.operators import mails as ops
from missive.operators import reports
from missive.operators.sketches import approx_distinct
from missive.sources.sinks import tuple_text
from missive.sources.tables import MAIL_ARCHIVE, MAILING_LISTS, read_table


def _mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MAIL_ARCHIVE)


def mail_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mails per (month, address): month, address, n_mails."""
    return ops.count_by_month_address(_mails(spark, tables_dir))


def mail_count_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly counts printed as '(month,address,n_mails)' lines."""
    return tuple_text(mail_count(spark, tables_dir), ["month", "address", "n_mails"])


def mail_count_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mails per (month, lower-cased address)."""
    return ops.count_by_month_address(_mails(spark, tables_dir), fold=True)


def clean_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned mail table (month, address, own_text, is_reply, ...)."""
    return ops.clean(_mails(spark, tables_dir))


def top_senders_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active addresses of each month, ties kept."""
    return ops.top_senders_per_month(mail_count(spark, tables_dir), 10)


def address_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.address_case_variants(_mails(spark, tables_dir))


def cross_list_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cross_list_senders(_mails(spark, tables_dir))


def hourly_mail_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_histogram(_mails(spark, tables_dir))


def mail_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.size_stats(_mails(spark, tables_dir))


def monthly_list_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.list_activity(_mails(spark, tables_dir),
                             read_table(spark, tables_dir, MAILING_LISTS))


def sender_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sender_activity_span(_mails(spark, tables_dir))


def new_senders_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.new_senders_per_month(_mails(spark, tables_dir))


def sender_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each month's newcomers who post in each later month."""
    return ops.sender_retention(_mails(spark, tables_dir))


def approx_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per archive month."""
    rows = _mails(spark, tables_dir).select(
        calendar_month("archived_at").alias("month"), address_of("sender").alias("address"))
    return approx_distinct(rows, "address", by=["month"], out="n_senders_est")


def mail_send_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The send time of every archived record in UTC, from whatever form it was written in."""
    time, has_zone = sent_time("sent_at")
    return _mails(spark, tables_dir).select("message_id", "archived_at", "sent_at", time.alias("sent_time"), has_zone.alias("has_zone"))


def activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mails, senders and new threads by list, year and month, with all subtotals."""
    return reports.activity_report(_mails(spark, tables_dir))


def build_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each branch's build was broken, and for how long."""
    return builds.build_outages(_mails(spark, tables_dir))
