"""Archive file jobs: parsing, quarantine, validation report and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.operators import complete_archive as complete
from missive.sources import archive
from missive.sources.tables import ARCHIVE_FILES, MAIL_ARCHIVE, read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE_FILES)


def parse_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed six-field records of every archive file."""
    return archive.parse_archive_files(_files(spark, tables_dir))


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records too short for the schema, with file and record number."""
    return archive.archive_rejects(_files(spark, tables_dir))


def archive_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.archive_file_report(_files(spark, tables_dir))


def export_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mail as a record of the archive format, but for those that it can't hold."""
    return archive.exported_records(read_table(spark, tables_dir, MAIL_ARCHIVE))


def complete_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive files and mail table as one archive without repeats."""
    return complete.complete_archive(_files(spark, tables_dir), read_table(spark, tables_dir, MAIL_ARCHIVE))
