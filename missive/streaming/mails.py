"""Mail-archive streams: ingest, monthly counts, reply graph, archive parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.mail import address_of, is_reply, month_of
from missive.operators.duplicates import row_fingerprint
from missive.operators.models import label_records, load_topic_model
from missive.sources import archive
from missive.sources.tables import MAIL_COLUMNS


def ingest(mails: DataFrame) -> DataFrame:
    """Archive records minus exact duplicates of records already ingested.

    Deduplication keys on a SHA-256 fingerprint of all eight columns, so
    the state store holds 64 hex characters per distinct record instead of
    whole bodies.
    """
    return (mails.withColumn("fp", row_fingerprint())
            .dropDuplicates(["fp"]).select(*MAIL_COLUMNS))


def monthly_counts(mails: DataFrame) -> DataFrame:
    """Running mails per (month, address) (update mode)."""
    return (mails.select(month_of("sent_at").alias("month"), address_of("sender").alias("address"))
            .groupBy("month", "address").agg(F.count("*").alias("n_mails")))


def reply_pairs(mails: DataFrame) -> DataFrame:
    """Newly matched (replier, author) pairs, whichever side arrives first.

    A stream-stream inner join keeps replies and parents in state, once each,
    until their partner arrives, however much later.  Self pairs are dropped.
    A reply meets only the rows of its parent, so the work for a mail with very
    many replies grows with their number, and its state is read row by row.
    """
    children = mails.where(is_reply("reply_to")).select("reply_to", address_of("sender").alias("replier"))
    parents = mails.select(F.col("message_id").alias("parent_id"), address_of("sender").alias("author"))
    return (children.join(parents, F.col("reply_to") == F.col("parent_id"), "inner")
            .where(F.col("replier") != F.col("author"))
            .select("replier", "author"))


def edge_increments_sink(out_dir: str):
    """foreachBatch function writing each batch's edge weight increments."""
    root = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("replier", "author").agg(F.count("*").alias("n_replies"))
         .write.mode("overwrite").parquet(f"{root}/batch_id={batch_id:09d}"))

    return write


def archive_sink(records_dir: str, rejects_dir: str):
    """foreachBatch function parsing landed archive files into two tables."""
    records_root, rejects_root = records_dir.rstrip("/"), rejects_dir.rstrip("/")

    def write(files: DataFrame, batch_id: int) -> None:
        archive.write_parsed_archive(files, f"{records_root}/batch_id={batch_id:09d}",
                                     f"{rejects_root}/batch_id={batch_id:09d}")

    return write


def topic_sink(model_path: str, out_dir: str):
    """foreachBatch function labelling the mails of landed archive files with a saved model."""
    root, model = out_dir.rstrip("/"), load_topic_model(model_path)

    def write(files: DataFrame, batch_id: int) -> None:
        keep = ("archive_name", "list_id")
        records = archive.accepted_records(archive.archive_pieces(files, keep=keep), keep=keep)
        (label_records(records, model).select("archive_name", "record_no", "message_id", "category")
         .write.mode("overwrite").parquet(f"{root}/batch_id={batch_id:09d}"))

    return write
