"""Thread, version and duplicate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.operators import answerers, duplicates, quotes, reading_order, reports, search, store, threads
from missive.sources.tables import MAIL_ARCHIVE, read_table


def _mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MAIL_ARCHIVE)


def upsert_mail_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mail store after merging the whole archive: latest version per id."""
    return store.store_rows(_mails(spark, tables_dir))


def thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.thread_roots(_mails(spark, tables_dir))


def thread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.thread_stats(_mails(spark, tables_dir))


def top_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    mails = _mails(spark, tables_dir)
    # One reduction of the archive to its latest versions serves all steps.
    latest = store.latest_versions(
        mails, columns=("reply_to", "sender", "archived_at", "subject")).checkpoint()
    return threads.top_threads(mails, threads.thread_stats(mails, latest=latest), 20,
                               latest=latest)


def unanswered_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.unanswered_threads(_mails(spark, tables_dir))


def response_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.response_rate_by_month(_mails(spark, tables_dir))


def thread_participants_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.thread_participants_per_month(_mails(spark, tables_dir))


def sender_response_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.sender_response_rate(_mails(spark, tables_dir))


def duplicate_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_message_ids(_mails(spark, tables_dir))


def exact_duplicate_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.exact_duplicate_bodies(_mails(spark, tables_dir))


def list_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median time to the first reply per list and month."""
    return threads.list_response_times(_mails(spark, tables_dir))


def rejoin_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads by reply links, and by subject where a link was lost."""
    return threads.rejoin_threads(_mails(spark, tables_dir))


def thread_reading_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mail's place and depth in its thread, as an archive page shows it."""
    return reading_order.reading_order(_mails(spark, tables_dir))


def quote_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mail that each mail quotes, found by its text."""
    return quotes.quote_sources(_mails(spark, tables_dir))


def peak_open_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most threads that each list had open at once, and when."""
    return reports.peak_open_threads(_mails(spark, tables_dir))


def vote_turnout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each vote, the people who took part and those active on its list meanwhile."""
    return reports.vote_turnout(_mails(spark, tables_dir))


def issue_discussions(spark: SparkSession, tables_dir: str, keys: tuple[str, ...] | None = None) -> DataFrame:
    """The threads that discuss each tracker issue, for links from issue pages."""
    return search.issue_discussions(_mails(spark, tables_dir), keys)


def answerer_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three people who could answer each question without a reply, and the terms that they know."""
    return answerers.answerer_suggestions(_mails(spark, tables_dir))
