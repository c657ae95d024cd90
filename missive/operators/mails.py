"""Per-mail cleaning and the activity tables built on it.

``clean`` adds the derived columns every job groups on; the other
functions are single-pass aggregations whose partial (map-side) phase
shrinks the data before the shuffle, so a hot sender or month costs one
row per map task, not one row per mail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.functions.mail import (address_of, calendar_month, fold_case, is_reply,
                                    month_of, own_text, send_weekday_hour)


def with_month(df: DataFrame, column: str = "sent_at", out: str = "month") -> DataFrame:
    """Add the month key of a written send time (text slicing, no parsing)."""
    return df.withColumn(out, month_of(column))


def with_address(df: DataFrame, column: str = "sender", out: str = "address") -> DataFrame:
    """Add the address of a From header (last token, '<' '>' removed)."""
    return df.withColumn(out, address_of(column))


def strip_quoted(df: DataFrame, column: str = "body", out: str = "own_text") -> DataFrame:
    """Add the author's own text: trimmed body cut before its first '>'."""
    return df.withColumn(out, own_text(column))


def clean(mails: DataFrame) -> DataFrame:
    """The cleaned mail table: one row per archive row, repeats kept.

    month (text of sent_at before its second '-'), address (From header
    reduced to its address, case kept), own_text (body minus quoted tail),
    is_reply, plus the identifying columns copied through.
    """
    return mails.select(
        "message_id",
        month_of("sent_at").alias("month"),
        address_of("sender").alias("address"),
        own_text("body").alias("own_text"),
        is_reply("reply_to").alias("is_reply"),
        "reply_to", "list_id", "archived_at",
    )


def count_by_month_address(mails: DataFrame, fold: bool = False) -> DataFrame:
    """Mails per (month, address); the monthly activity table.

    Every row counts, repeated rows and ids included; a null month is its
    own group.  With ``fold`` the address is lower-cased (full Unicode
    mapping) and the column is named ``address_folded``.
    """
    address = address_of("sender")
    name = "address"
    if fold:
        address, name = fold_case(address), "address_folded"
    return (mails.select(month_of("sent_at").alias("month"), address.alias(name))
            .groupBy("month", name).agg(F.count("*").alias("n_mails")))


def top_senders_per_month(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most active addresses of each month, ties sharing a rank.

    ``rank`` filtered by a constant lets Spark insert a per-partition
    window group limit before the shuffle, so only candidate rows move.
    """
    w = Window.partitionBy("month").orderBy(F.col("n_mails").desc())
    return (counts.where(F.col("month").isNotNull())
            .withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "address", "n_mails"))


def address_case_variants(mails: DataFrame) -> DataFrame:
    """Addresses written in several spellings that differ only in case."""
    per_address = (mails.select(address_of("sender").alias("address"))
                   .groupBy("address").agg(F.count("*").alias("n")))
    return (per_address.groupBy(fold_case("address").alias("folded"))
            .agg(F.count("*").alias("n_spellings"),
                 F.sort_array(F.collect_list("address")).alias("spellings"),
                 F.sum("n").alias("n_mails"))
            .where(F.col("n_spellings") >= 2)
            .select("folded", "spellings", "n_mails"))


def cross_list_senders(mails: DataFrame) -> DataFrame:
    """Addresses that post to two or more mailing lists."""
    per_list = (mails.select(address_of("sender").alias("address"), "list_id")
                .groupBy("address", "list_id").agg(F.count("*").alias("n")))
    return (per_list.groupBy("address")
            .agg(F.count("*").alias("n_lists"),
                 F.sort_array(F.collect_list("list_id")).alias("list_ids"),
                 F.sum("n").alias("n_mails"))
            .where(F.col("n_lists") >= 2))


def hourly_histogram(mails: DataFrame) -> DataFrame:
    """Mails by ISO weekday and hour of strictly formatted local send times."""
    weekday, hour = send_weekday_hour("sent_at")
    return (mails.select(weekday.alias("weekday"), hour.alias("hour"))
            .where(F.col("weekday").isNotNull())
            .groupBy("weekday", "hour").agg(F.count("*").alias("n_mails")))


def size_stats(mails: DataFrame) -> DataFrame:
    """Per list: mails, null bodies, total, largest and mean body length."""
    chars = F.coalesce(F.char_length("body"), F.lit(0)).cast("bigint")
    return (mails.select("list_id", F.col("body").isNull().alias("no_body"), chars.alias("chars"))
            .groupBy("list_id")
            .agg(F.count("*").alias("n_mails"),
                 F.count_if("no_body").alias("n_null_body"),
                 F.sum("chars").alias("total_chars"),
                 F.max("chars").alias("max_chars"))
            .withColumn("avg_chars", F.col("total_chars").cast("double") / F.col("n_mails")))


def list_activity(mails: DataFrame, lists: DataFrame) -> DataFrame:
    """Per (list, month): mails, distinct senders, thread starts and replies.

    The list names come from the small, fixed lists table; the optimizer
    broadcasts it when its measured size is under the broadcast threshold.
    """
    rows = mails.select("list_id", month_of("sent_at").alias("month"),
                        address_of("sender").alias("address"),
                        is_reply("reply_to").alias("reply"))
    stats = (rows.groupBy("list_id", "month")
             .agg(F.count("*").alias("n_mails"),
                  F.count_distinct("address").alias("n_senders"),
                  F.count_if(~F.col("reply")).alias("n_starts"),
                  F.count_if("reply").alias("n_replies")))
    names = lists.select("list_id", "list_name")
    return (stats.join(names, "list_id", "left")
            .select("list_id", "list_name", "month", "n_mails", "n_senders",
                    "n_starts", "n_replies"))


def sender_activity_span(mails: DataFrame) -> DataFrame:
    """Per address: mails, first and last archive time, active months."""
    return (mails.select(address_of("sender").alias("address"), "archived_at",
                         calendar_month("archived_at").alias("archive_month"))
            .groupBy("address")
            .agg(F.count("*").alias("n_mails"),
                 F.min("archived_at").alias("first_archived_at"),
                 F.max("archived_at").alias("last_archived_at"),
                 F.count_distinct("archive_month").alias("n_months")))


def new_senders_per_month(mails: DataFrame) -> DataFrame:
    """Per archive month: addresses posting for the first time, and active ones."""
    rows = mails.select(address_of("sender").alias("address"),
                        calendar_month("archived_at").alias("month"))
    active_pairs = rows.groupBy("address", "month").agg(F.count("*").alias("n"))
    first = (active_pairs.groupBy("address").agg(F.min("month").alias("month"))
             .groupBy("month").agg(F.count("*").alias("n_new")))
    active = active_pairs.groupBy("month").agg(F.count("*").alias("n_active"))
    return first.join(active, "month", "inner").select("month", "n_new", "n_active")


def sender_retention(mails: DataFrame) -> DataFrame:
    """Per month of first posts and number of months since: how many of its newcomers post.

    Every cohort has a row for each month up to the archive's newest, months
    without activity included.
    """
    month = (F.year("archived_at") * 12 + F.month("archived_at") - 1).alias("month")
    active = mails.select(address_of("sender").alias("address"), month).distinct()
    # An address has one row a month here, so its window stays small.
    first = F.min("month").over(Window.partitionBy("address"))
    counts = (active.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
              .agg(F.count("*").alias("n_active")))
    newest = mails.select(F.max(month)).scalar()
    cohorts = (counts.where("months_since = 0")
               .select("first", F.col("n_active").alias("cohort_size"),
                       F.explode(F.sequence(F.lit(0), newest - F.col("first"))).alias("months_since")))
    n_active = F.coalesce("n_active", F.lit(0).cast("bigint"))
    return (cohorts.join(counts, ["first", "months_since"], "left")
            .select(F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
                    "months_since", "cohort_size", n_active.alias("n_active"),
                    (n_active.cast("double") / F.col("cohort_size")).alias("retention")))


def mail_count(mails: DataFrame) -> DataFrame:
    """The monthly mail counts of an archive: month, address, n_mails."""
    return count_by_month_address(mails)
