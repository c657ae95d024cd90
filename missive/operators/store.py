"""Latest version per message id, and merging batches into a mail store.

A message id can be archived several times (re-sent, edited copies).  The
version that wins is the row with the latest ``archived_at``; ties go to
the greatest (sent_at, sender, subject, body, reply_to, list_id), strings
compared as binary and nulls lowest.  Because that choice is a maximum
over a total order, merging is associative and idempotent: loading the
input in any batches, in any order, gives the same store.

The maximum is taken with ``max(struct(...))``, which aggregates partially
before the shuffle, so an id with many versions never gathers its rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.sources.tables import MAIL_COLUMNS

# Order of preference after message_id: later archive time first, then the
# remaining fields as tie breakers.
VERSION_ORDER = ("archived_at", "sent_at", "sender", "subject", "body", "reply_to", "list_id")


def latest_versions(mails: DataFrame, columns: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """One row per message_id: its winning version (the requested columns).

    When the body is not requested, the body does not need to travel: rows
    are compared on (archived_at, sent_at, sender, subject) and a SHA-256 of
    the remaining fields.  If an id's best rows on those fields all carry the
    same digest, they are the same version and any of them wins.  Only ids
    whose best rows differ in body, reply_to or list_id (rare: equal archive
    times with different content) are decided again on the full rows.
    """
    if "body" in columns:
        return _latest_full(mails, columns)
    lead = ["archived_at", "sent_at", "sender", "subject"]
    rest = F.sha2(F.to_json(F.struct(F.col("body"), F.col("reply_to"),
                                     F.col("list_id").cast("string")),
                            {"ignoreNullFields": "false"}), 256)
    hexes, reversed_hexes = "0123456789abcdef", "fedcba9876543210"
    extra = [c for c in ("reply_to", "list_id") if c in columns]
    rows = mails.select("message_id", *lead, *extra, rest.alias("fp"))
    summary = rows.groupBy("message_id").agg(
        F.max(F.struct(*lead, "fp", *extra)).alias("hi"),
        F.max(F.struct(*lead, F.translate("fp", hexes, reversed_hexes).alias("fp"))).alias("lo"))
    settled = F.col("hi.fp") == F.translate("lo.fp", hexes, reversed_hexes)
    decided = summary.where(settled).select(
        "message_id", *[F.col(f"hi.{c}").alias(c) for c in columns])
    open_ids = summary.where(~settled).select("message_id")
    undecided = _latest_full(mails.join(open_ids, "message_id", "left_semi"), columns)
    return decided.unionByName(undecided)


def _latest_full(mails: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("v")
    winners = mails.groupBy("message_id").agg(best)
    return winners.select("message_id", *[F.col(f"v.{c}").alias(c) for c in columns])


def store_rows(mails: DataFrame) -> DataFrame:
    """The store's rows, in the archive's column order."""
    return latest_versions(mails).select(*MAIL_COLUMNS)


def merge_into_store(spark: SparkSession, store_path: str, batch: DataFrame) -> None:
    """Merge a batch of archive rows into the Parquet store at ``store_path``.

    Only the batch's own winners are added; ``read_store`` picks the winners
    among all batches.  So a merge costs as much as its batch, whatever the
    store's size, and repeating one, also after it was interrupted, changes
    nothing that readers see.  To compact a store, merge what ``read_store``
    returns into a new one.
    """
    store_rows(batch).write.mode("append").parquet(store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The latest version of every mail in the store."""
    return store_rows(spark.read.parquet(store_path))
