"""One archive out of raw archive files and the mail table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.mail import CONTROL_AND_SPACE, is_blank
from missive.operators.store import VERSION_ORDER, store_rows
from missive.session import written
from missive.sources.archive import accepted_records, archive_pieces, rejected_records
from missive.sources.tables import MAIL_COLUMNS, RECORD_FIELDS


def _file_records(pieces: DataFrame) -> DataFrame:
    # Where files put a newline after each delimiter, ids begin with it.
    clean = {name: F.btrim(name, F.lit(CONTROL_AND_SPACE)) for name in ("message_id", "reply_to")}
    return accepted_records(pieces, keep=("archive_name", "list_id")).withColumns(clean)


def complete_archive(files: DataFrame, mails: DataFrame) -> DataFrame:
    """The mails of archive files and of the mail table together, one row for each message_id.

    A mail that the table has is taken from there (source ``table``), in its
    latest version.  Any other is the first record of its id by archive_name and
    record_no (source ``file``); it has no archived_at.  Ids of file records lose
    characters U+0000-U+0020 at both ends, and records without an id are left out.
    """
    return _combined(_file_records(archive_pieces(files, keep=("archive_name", "list_id"))), mails)


def _combined(records: DataFrame, mails: DataFrame) -> DataFrame:
    fields = [name for name in VERSION_ORDER if name != "archived_at"]
    # Both sides are aggregated by id, so the join needs no further shuffle.
    first = (records.where("message_id != ''").groupBy("message_id")
             .agg(F.min(F.struct("archive_name", "record_no", *fields)).alias("record")))
    stored = store_rows(mails).select("message_id", F.struct(*VERSION_ORDER).alias("mail"))
    in_table = F.col("mail").isNotNull()
    either = {name: F.when(in_table, F.col(f"mail.{name}")).otherwise(F.col(f"record.{name}")).alias(name) for name in fields}
    either |= {"message_id": F.col("message_id"), "archived_at": F.col("mail.archived_at").alias("archived_at")}
    return (stored.join(first, "message_id", "full")
            .select(*(either[name] for name in MAIL_COLUMNS), F.when(in_table, "table").otherwise("file").alias("source")))


def write_complete_archive(files: DataFrame, mails: DataFrame, archive_path: str, quarantine_path: str) -> None:
    """Write the complete archive, and the file records that can't be used: too short, or without an id."""
    pieces = written(archive_pieces(files, keep=("archive_name", "list_id")), "archive-pieces")
    _combined(_file_records(pieces), mails).write.mode("overwrite").parquet(archive_path)
    unnamed = ~F.col("blank") & (F.size("fields") >= len(RECORD_FIELDS)) & is_blank(F.get("fields", F.lit(0)))
    (rejected_records(pieces).unionByName(pieces.where(unnamed).select("archive_name", "record_no", "n_fields", "raw"))
     .write.mode("overwrite").parquet(quarantine_path))
