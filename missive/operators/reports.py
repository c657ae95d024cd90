"""Reports over the mail store: subtotals, open threads, vote turnout and snapshot changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.functions.mail import CONTROL_AND_SPACE, address_of, fold_case, is_reply, sent_time
from missive.operators.store import latest_versions
from missive.operators.threads import thread_roots, thread_stats
from missive.session import written

# The levels of the activity report with the columns that each one groups by.
LEVELS = {"list_month": ("list_id", "year", "month"), "list_year": ("list_id", "year"), "list": ("list_id",),
          "month": ("year", "month"), "year": ("year",), "all": ()}
_COMPARED = ("sent_at", "sender", "subject", "body", "reply_to", "list_id")


def activity_report(mails: DataFrame) -> DataFrame:
    """Mails, distinct senders and new threads by list, year and month, with all subtotals.

    ``level`` names what a row covers.  Mails without a readable send time have
    groups of their own with null year and month, which only ``level`` tells from
    a subtotal.  Counts are formed by sender first, so that a subtotal over
    everything adds up few rows.
    """
    time, _ = sent_time("sent_at")
    latest = latest_versions(mails, columns=("sent_at", "sender", "reply_to", "list_id"))
    by_sender = (latest.select("list_id", F.year(time).alias("year"), F.month(time).alias("month"),
                               address_of("sender").alias("address"), is_reply("reply_to").alias("reply"))
                 .groupBy("list_id", "year", "month", "address").agg(F.count("*").alias("mails"), F.count_if(~F.col("reply")).alias("starts")))
    keys = ("list_id", "year", "month")
    # A grouping id has a bit for each column left out, the first column's highest.
    ids = {sum(1 << (2 - i) for i, key in enumerate(keys) if key not in level): name for name, level in LEVELS.items()}
    level = F.element_at(F.create_map(*(F.lit(x) for pair in ids.items() for x in pair)), F.grouping_id(*keys).cast("int"))
    return (by_sender.groupingSets([[F.col(key) for key in level] for level in LEVELS.values()], *keys)
            .agg(level.alias("level"), F.sum("mails").alias("n_mails"), F.count_distinct("address").alias("n_senders"), F.sum("starts").alias("n_starts"))
            .select("level", *keys, "n_mails", "n_senders", "n_starts"))


def _threads(mails: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Threads with their list and the given columns of their first mail, the latest versions, and the roots."""
    latest = written(latest_versions(mails, columns=("reply_to", "sender", "archived_at", "list_id", *columns)), "latest-versions")
    roots = written(thread_roots(mails, latest=latest), "thread-roots")
    first = latest.select(F.col("message_id").alias("root_id"), "list_id", *columns)
    return thread_stats(mails, roots=roots, latest=latest).join(first, "root_id"), latest, roots


def peak_open_threads(mails: DataFrame) -> DataFrame:
    """Per list: its threads, the most of them open at one moment, and the earliest such moment.

    A thread is open from its first to its last mail, both included.  Openings and
    closings are summed up by day first; a day then starts from the sum of the
    days before it, so that no task orders all threads of a list.
    """
    threads, _, _ = _threads(mails)
    events = F.inline(F.array(F.struct(F.col("first_archived_at").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                              F.struct(F.col("last_archived_at").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))))
    moments = written(threads.select("list_id", events).groupBy("list_id", F.to_date("at").alias("day"), "at")
                      .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")), "thread-moments")
    earlier = Window.partitionBy("list_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("list_id", "day").agg(F.sum(F.col("opened") - F.col("closed")).alias("change"))
            .select("list_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("from_before")))
    so_far = Window.partitionBy("list_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What closes at a moment is still open at that moment.
    count = F.col("from_before") + F.sum(F.col("opened") - F.col("closed")).over(so_far) + F.col("closed")
    age = -F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("at"))
    return (moments.join(days, ["list_id", "day"]).select("list_id", "opened", "at", age.alias("age"), count.alias("open"))
            .groupBy("list_id").agg(F.sum("opened").alias("n_threads"), F.max("open").alias("max_open"),
                                    F.max_by("at", F.struct("open", "age")).alias("reached_at")))


def vote_turnout(mails: DataFrame) -> DataFrame:
    """For each vote, how many of the people active on its list while it was open took part.

    A vote is a thread whose subject begins with ``[VOTE]``.  Active people are
    estimated, to about 2%: every list has a sketch of its addresses for each
    day and each month.  A vote merges the sketches of the whole months in its
    time and of the days around them, so one open for years reads few rows.
    """
    threads, latest, roots = _threads(mails, "subject")
    subject = fold_case(F.ltrim("subject", F.lit(CONTROL_AND_SPACE)))
    votes = written(threads.where(subject.startswith("[vote]")).select(
        "root_id", "list_id", F.to_date("first_archived_at").alias("opened_on"), F.to_date("last_archived_at").alias("closed_on")), "votes")
    voters = (roots.join(votes.select("root_id", "list_id"), "root_id").join(latest.select("message_id", "list_id", "sender"), ["message_id", "list_id"])
              .groupBy("root_id").agg(F.count_distinct(address_of("sender")).alias("n_voters")))

    posts = mails.select("list_id", F.to_date("archived_at").alias("day"), address_of("sender").alias("address"))
    by_day = written(posts.groupBy("list_id", "day").agg(F.hll_sketch_agg("address", F.lit(14)).alias("people")), "people-by-day")
    month = F.trunc("day", "month")
    by_month = by_day.groupBy("list_id", month.alias("day")).agg(F.hll_union_agg("people").alias("people"))
    people = by_day.withColumn("whole_month", F.lit(False)).unionByName(by_month.withColumn("whole_month", F.lit(True)))
    days = votes.select("root_id", "list_id", "opened_on", "closed_on", F.explode(F.sequence("opened_on", "closed_on")).alias("day"))
    inside = (month >= F.col("opened_on")) & (F.last_day("day") <= F.col("closed_on"))
    spans = days.select("root_id", "list_id", inside.alias("whole_month"), F.when(inside, month).otherwise(F.col("day")).alias("day")).distinct()
    active = (spans.join(people, ["list_id", "day", "whole_month"]).groupBy("root_id")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("n_active")))
    return (votes.join(voters, "root_id").join(active, "root_id")
            .select("root_id", "list_id", "opened_on", "closed_on", "n_voters", "n_active",
                    (F.col("n_voters").cast("double") / F.col("n_active")).alias("turnout")))


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The mails that two snapshots of an archive don't have in common.

    ``change`` is ``added``, ``removed`` or ``changed``, with the names of the
    columns that differ.  Each snapshot counts by its latest versions, so exact
    repeats change nothing.  Nulls equal only nulls.
    """
    side = lambda mails, name: latest_versions(mails).select("message_id", F.struct(*_COMPARED).alias(name))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in _COMPARED)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("differing") > 0, "changed")
    return (side(old, "old").join(side(new, "new"), "message_id", "full")
            .withColumn("differing", differing).withColumn("change", change).where("change IS NOT NULL")
            .select("message_id", "change", F.when(F.col("change") == "changed", F.col("differing")).alias("changed_columns")))
