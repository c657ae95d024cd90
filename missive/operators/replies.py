"""The reply graph: who replies to whom, and what follows from it.

A reply row r matches every parent row p with ``p.message_id ==
r.reply_to`` (exact text).  Repeated rows multiply matches, missing parents
drop out, and pairs whose two addresses are equal (case-sensitive) are
self-replies.

Scale: both sides are first aggregated to ``(id, address) -> rows``
before the join, so a parent with a million replies from a thousand
people joins a thousand rows, and the join multiplies the counts.  The
remaining skew on a hot parent id is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.functions.mail import address_of, is_reply, month_of, send_seconds


def only_replies(mails: DataFrame, column: str = "reply_to") -> DataFrame:
    """Keep reply rows: reply_to neither null nor the text 'null'."""
    return mails.where(is_reply(column))


def drop_self_replies(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose replier and author addresses are equal (case-sensitive)."""
    return pairs.where(F.col("replier") != F.col("author"))


def reply_pairs(mails: DataFrame, include_roots: bool = True) -> DataFrame:
    """One (replier, author) row per matched pair of reply row and parent row.

    The row-level form of the reply self-join, self pairs included; repeated
    rows multiply matches and replies to missing parents drop out.  With
    ``include_roots=False`` the parent side is limited to replies, as the
    original job was coded.
    """
    replies = only_replies(mails)
    children = replies.select("reply_to", address_of("sender").alias("replier"))
    parent_rows = mails if include_roots else replies
    parents = parent_rows.select(F.col("message_id").alias("parent_id"),
                                 address_of("sender").alias("author"))
    return (children.join(parents, children.reply_to == parents.parent_id, "inner")
            .select("replier", "author"))


def count_edges(pairs: DataFrame) -> DataFrame:
    """Weighted edges: matched pairs per (replier, author)."""
    return pairs.groupBy("replier", "author").agg(F.count("*").alias("n_replies"))


def reply_edges(mails: DataFrame, include_roots: bool = True,
                by_month: bool = False, by_list: bool = False) -> DataFrame:
    """Weighted directed edges (replier -> author) with ``n_replies``.

    ``include_roots=False`` reproduces the job as originally coded: the
    reply filter feeds both sides of the join, so thread starts are never
    parents.  The default counts every reply connection.  ``by_month`` and
    ``by_list`` split the edges by the month or the list of the reply.
    """
    replies = only_replies(mails)
    splits, split_names = [], []
    if by_month:
        splits.append(month_of("sent_at").alias("month"))
        split_names.append("month")
    if by_list:
        splits.append(F.col("list_id"))
        split_names.append("list_id")
    child_keys = ["reply_to", "replier"] + split_names
    children = (replies.select("reply_to", address_of("sender").alias("replier"), *splits)
                .groupBy(*child_keys).agg(F.count("*").alias("n_child")))
    parent_rows = mails if include_roots else replies
    parents = (parent_rows.select(F.col("message_id").alias("parent_id"),
                                  address_of("sender").alias("author"))
               .groupBy("parent_id", "author").agg(F.count("*").alias("n_parent")))
    pairs = drop_self_replies(
        children.join(parents, children.reply_to == parents.parent_id, "inner"))
    keys = split_names + ["replier", "author"]
    return (pairs.groupBy(*keys)
            .agg(F.sum(F.col("n_child") * F.col("n_parent")).alias("n_replies")))


def reply_degrees(edges: DataFrame) -> DataFrame:
    """Per address: replies sent and received, distinct partners each way."""
    sent = (edges.groupBy(F.col("replier").alias("address"))
            .agg(F.sum("n_replies").alias("n_sent"), F.count("*").alias("n_sent_to")))
    received = (edges.groupBy(F.col("author").alias("address"))
                .agg(F.sum("n_replies").alias("n_received"),
                     F.count("*").alias("n_received_from")))
    zero = F.lit(0).cast("bigint")
    return (sent.join(received, "address", "full")
            .select("address",
                    F.coalesce("n_sent", zero).alias("n_sent"),
                    F.coalesce("n_received", zero).alias("n_received"),
                    F.coalesce("n_sent_to", zero).alias("n_sent_to"),
                    F.coalesce("n_received_from", zero).alias("n_received_from")))


def mutual_repliers(edges: DataFrame) -> DataFrame:
    """Unordered address pairs with reply edges in both directions."""
    forward = edges.select(F.col("replier").alias("address_a"),
                           F.col("author").alias("address_b"),
                           F.col("n_replies").alias("n_a_to_b"))
    backward = edges.select(F.col("author").alias("address_a"),
                            F.col("replier").alias("address_b"),
                            F.col("n_replies").alias("n_b_to_a"))
    return (forward.where(F.col("address_a") < F.col("address_b"))
            .join(backward, ["address_a", "address_b"], "inner"))


def reply_latency(mails: DataFrame) -> DataFrame:
    """One row per matched (reply row, parent row) with the send-time gap.

    Self-replies are kept.  ``latency_s`` is null unless both send times are
    strict yyyy-MM-dd-HH:mm:ss local times; it may be negative.  The month
    of the reply is carried for the per-month summaries.
    """
    children = (mails.where(is_reply("reply_to"))
                .select("message_id", "reply_to",
                        address_of("sender").alias("replier"),
                        month_of("sent_at").alias("month"),
                        send_seconds("sent_at").alias("t_reply")))
    parents = mails.select(F.col("message_id").alias("parent_id"),
                           address_of("sender").alias("author"),
                           send_seconds("sent_at").alias("t_parent"))
    return (children.join(parents, children.reply_to == parents.parent_id, "inner")
            .select("message_id", "parent_id", "replier", "author", "month",
                    (F.col("t_reply") - F.col("t_parent")).alias("latency_s")))


def median_latency(latency: DataFrame, by: list[str]) -> DataFrame:
    """Per group: the number of latencies (n), exact lower median and mean.

    The median is the first value whose running count reaches half the group.
    Latencies are counted by value and by hour.  The running count over a
    group's hours finds the hour that holds the median, and only that hour's
    values, 3,600 at most, are then gone through.
    """
    counted = (latency.where(F.col("latency_s").isNotNull())
               .groupBy(*by, "latency_s").agg(F.count("*").alias("c"))
               .withColumn("hour", F.floor(F.col("latency_s") / 3600)))
    group = Window.partitionBy(*by)
    hours = (counted.groupBy(*by, "hour")
             .agg(F.sum("c").alias("in_hour"), F.sum(F.col("c") * F.col("latency_s")).alias("total"))
             .select(*by, "hour", (F.sum("in_hour").over(group.orderBy("hour")) - F.col("in_hour")).alias("before"),
                     "in_hour", F.sum("in_hour").over(group).alias("n"), F.sum("total").over(group).alias("total")))
    middle = hours.where("before * 2 < n AND (before + in_hour) * 2 >= n").drop("in_hour")
    return (counted.join(middle, [*by, "hour"])
            .withColumn("running", F.col("before") + F.sum("c").over(group.orderBy("latency_s")))
            .where(F.col("running") * 2 >= F.col("n"))
            .groupBy(*by)
            .agg(F.first("n").alias("n"),
                 F.min("latency_s").alias("median_s"),
                 (F.first("total").cast("double") / F.first("n")).alias("mean_s")))


def latency_by_month(latency: DataFrame) -> DataFrame:
    """Per reply month: pairs, exact lower median and mean latency."""
    return median_latency(latency, ["month"]).withColumnRenamed("n", "n_pairs")


def latency_quantiles(latency: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile latency per reply month.

    ``percentile_approx`` keeps a mergeable quantile summary per month, so
    memory stays bounded whatever the month's volume; with accuracy 10000
    the rank error is at most 1/10000.
    """
    q = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy)
    return (latency.where(F.col("latency_s").isNotNull())
            .groupBy("month")
            .agg(F.count("*").alias("n_pairs"), q.alias("q"))
            .select("month", "n_pairs",
                    F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                    F.col("q")[2].alias("p99_s")))


def orphan_replies(mails: DataFrame) -> DataFrame:
    """Parent ids named by replies but absent from the archive, with counts.

    Replies are counted per parent id before the anti-join, so a hot
    missing parent costs one row after the map-side aggregation.
    """
    named = (mails.where(is_reply("reply_to"))
             .groupBy("reply_to").agg(F.count("*").alias("n_replies")))
    ids = mails.select(F.col("message_id").alias("reply_to")).distinct()
    return named.join(ids, "reply_to", "left_anti")


def reply_graph(mails: DataFrame, include_roots: bool = False) -> DataFrame:
    """The weighted reply graph; by default as the original job computes it.

    ``include_roots=True`` gives every reply connection, replies to thread
    starts included.
    """
    return reply_edges(mails, include_roots=include_roots)
