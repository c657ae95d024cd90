"""Thread reconstruction by following reply links to the first mail.

Every distinct message id takes the reply_to of its latest version.  Roots
(no parent) and orphans (parent id not in the archive) end a chain.  The
chain is followed by pointer jumping: each round replaces a pending
mail's pointer by its target's pointer, so a chain of depth d resolves in
about log2(d) joins instead of d.  Mails on, or leading into, a reply
cycle never reach an end; a round in which the number of pending mails
does not shrink proves that all remaining ones are such mails.  Each
round checkpoints the mails it moved to the shared work folder, which cuts
the lineage and lets a lost executor be recovered from the last round;
resolved mails are written once, so the writes shrink with the pending set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.functions.mail import CONTROL_AND_SPACE, address_of, fold_case, is_reply, month_of, send_seconds
from missive.operators.replies import median_latency
from missive.operators.store import latest_versions
from missive.session import work_root, written


def thread_roots(mails: DataFrame, max_rounds: int = 64,
                 latest: DataFrame | None = None) -> DataFrame:
    """Per distinct message id: root_id, depth and whether the thread is orphaned.

    ``latest`` may pass in the latest versions (with at least message_id and
    reply_to) when the caller needs them for other columns too, so that the
    archive is reduced to one row per id only once.
    """
    work_root(mails.sparkSession)
    if latest is None:
        latest = latest_versions(mails, columns=("reply_to",))
    latest = latest.select("message_id", "reply_to")
    ids = latest.select(F.col("message_id").alias("target"), F.lit(True).alias("exists"))
    # Thread starts all name the same parent, none, so they stay out of the join.
    start = ~is_reply("reply_to")
    replies = latest.where(is_reply("reply_to"))
    links = (replies.join(ids, F.col("reply_to") == F.col("target"), "left")
             .select("message_id", "reply_to", F.coalesce("exists", F.lit(False)).alias("exists"))
             .unionByName(latest.where(start).withColumn("exists", F.lit(False))))
    # done rows carry their answer; pending rows carry a pointer and the hops to it.
    state = written(links.select(
        "message_id",
        F.when(start | ~F.col("exists"), F.lit(True)).otherwise(F.lit(False)).alias("done"),
        F.when(start | ~F.col("exists"), F.col("message_id")).alias("root_id"),
        F.when(start | ~F.col("exists"), F.lit(0)).alias("depth"),
        (~start & ~F.col("exists")).alias("orphan"),
        F.when(~start & F.col("exists"), F.col("reply_to")).alias("ptr"),
        F.when(~start & F.col("exists"), F.lit(1)).alias("hops"),
    ), "thread-links")
    # Resolved mails are written once and kept as read-only pieces; each round
    # writes only the mails that were still pending when it started.
    resolved = [state.where(F.col("done"))]
    pending = state.where(~F.col("done"))
    n_pending = pending.count()
    for _ in range(max_rounds):
        if n_pending == 0:
            break
        lookup = _union(resolved + [pending])
        target = lookup.select(F.col("message_id").alias("t_id"), F.col("done").alias("t_done"),
                               F.col("root_id").alias("t_root"), F.col("depth").alias("t_depth"),
                               F.col("orphan").alias("t_orphan"), F.col("ptr").alias("t_ptr"),
                               F.col("hops").alias("t_hops"))
        moved = written(pending.join(target, F.col("ptr") == F.col("t_id"), "inner").select(
            "message_id",
            F.col("t_done").alias("done"),
            F.when(F.col("t_done"), F.col("t_root")).alias("root_id"),
            F.when(F.col("t_done"), F.col("hops") + F.col("t_depth")).alias("depth"),
            F.when(F.col("t_done"), F.col("t_orphan")).otherwise(F.lit(False)).alias("orphan"),
            F.when(~F.col("t_done"), F.col("t_ptr")).alias("ptr"),
            F.when(~F.col("t_done"), F.col("hops") + F.col("t_hops")).alias("hops"),
        ), "thread-links")
        resolved.append(moved.where(F.col("done")))
        pending = moved.where(~F.col("done"))
        still = pending.count()
        if still == n_pending:
            break
        n_pending = still
    final = _union(resolved + [pending])
    return final.select("message_id",
                        F.when(F.col("done"), F.col("root_id")).alias("root_id"),
                        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
                        F.coalesce(F.when(F.col("done"), F.col("orphan")), F.lit(False))
                        .alias("orphan"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def thread_stats(mails: DataFrame, roots: DataFrame | None = None,
                 latest: DataFrame | None = None) -> DataFrame:
    """Per thread: mails, participants, depth, first and last archive time."""
    if latest is None:
        latest = latest_versions(mails, columns=("reply_to", "sender", "archived_at")).checkpoint()
    roots = roots if roots is not None else thread_roots(mails, latest=latest)
    rows = (roots.where(F.col("root_id").isNotNull())
            .join(latest.select("message_id", address_of("sender").alias("address"),
                                "archived_at"), "message_id"))
    return (rows.groupBy("root_id")
            .agg(F.count("*").alias("n_mails"),
                 F.count_distinct("address").alias("n_participants"),
                 F.max("depth").alias("max_depth"),
                 F.min("archived_at").alias("first_archived_at"),
                 F.max("archived_at").alias("last_archived_at"),
                 F.max("orphan").alias("orphan")))


def top_threads(mails: DataFrame, stats: DataFrame, k: int = 20,
                latest: DataFrame | None = None) -> DataFrame:
    """The k largest threads with the subject of their first mail.

    The top k are chosen with a distributed take-ordered; only those k rows
    are joined to the subjects, a join of at most k rows.
    """
    top = stats.orderBy(F.col("n_mails").desc(), F.col("root_id")).limit(k)
    top = top.select("root_id", "n_mails",
                     F.row_number().over(
                         Window.orderBy(F.col("n_mails").desc(), F.col("root_id"))).alias("rank"))
    subjects = (latest if latest is not None
                else latest_versions(mails, columns=("subject",))).select("message_id", "subject")
    return (top.join(F.broadcast(subjects.join(top.select("root_id"),
                                               subjects.message_id == F.col("root_id"),
                                               "left_semi")),
                     F.col("root_id") == F.col("message_id"), "left")
            .select(F.col("rank").cast("int").alias("rank"), "root_id", "subject", "n_mails"))


def answered_starts(mails: DataFrame) -> DataFrame:
    """Thread starts (by latest version) with whether any row replies to them."""
    latest = latest_versions(mails, columns=("sent_at", "sender", "reply_to", "list_id"))
    starts = latest.where(~is_reply("reply_to"))
    parents = mails.select(F.col("reply_to").alias("message_id")).distinct() \
        .withColumn("answered", F.lit(True))
    return (starts.join(parents, "message_id", "left")
            .select("message_id", address_of("sender").alias("address"),
                    month_of("sent_at").alias("month"), "list_id",
                    F.coalesce("answered", F.lit(False)).alias("answered")))


def unanswered_threads(mails: DataFrame) -> DataFrame:
    """Thread-starting mails nobody replied to."""
    return (answered_starts(mails).where(~F.col("answered"))
            .select("message_id", "address", "month", "list_id"))


def response_rate_by_month(mails: DataFrame) -> DataFrame:
    """Per month of the start: starts, answered starts and their share."""
    return (answered_starts(mails).groupBy("month")
            .agg(F.count("*").alias("n_starts"), F.count_if("answered").alias("n_answered"))
            .withColumn("answer_rate", F.col("n_answered").cast("double") / F.col("n_starts")))


def sender_response_rate(mails: DataFrame) -> DataFrame:
    """Per address: thread starts, answered starts and their share."""
    return (answered_starts(mails).groupBy("address")
            .agg(F.count("*").alias("n_starts"), F.count_if("answered").alias("n_answered"))
            .withColumn("answer_rate", F.col("n_answered").cast("double") / F.col("n_starts")))


def thread_participants_per_month(mails: DataFrame) -> DataFrame:
    """Per month of the thread's first mail: threads started and their participants.

    n_threads counts reconstructed threads whose root falls in the month;
    n_participants counts distinct addresses that wrote any mail of those
    threads (latest versions, addresses case kept).
    """
    latest = latest_versions(mails, columns=("reply_to", "sender", "sent_at")).checkpoint()
    roots = thread_roots(mails, latest=latest).where(F.col("root_id").isNotNull())
    people = latest.select("message_id", address_of("sender").alias("address"))
    root_month = latest.select(F.col("message_id").alias("root_id"),
                               month_of("sent_at").alias("month"))
    members = roots.join(people, "message_id").join(root_month, "root_id")
    return (members.groupBy("month")
            .agg(F.count_distinct("root_id").alias("n_threads"),
                 F.count_distinct("address").alias("n_participants")))


def list_response_times(mails: DataFrame) -> DataFrame:
    """Per list and month of a thread start: answered starts and the median time to the first reply.

    The first reply is the earliest sent of all rows that name the start,
    whoever wrote them.  Starts without a readable pair of send times are
    left out.
    """
    starts = latest_versions(mails, columns=("sent_at", "reply_to", "list_id")).where(~is_reply("reply_to"))
    # One row a start, so that a start with any number of replies joins as one.
    first = (mails.groupBy(F.col("reply_to").alias("message_id"))
             .agg(F.min(send_seconds("sent_at")).alias("replied")))
    latency = (starts.join(first, "message_id")
               .select("list_id", month_of("sent_at").alias("month"),
                       (F.col("replied") - send_seconds("sent_at")).alias("latency_s")))
    return (median_latency(latency, ["list_id", "month"])
            .select("list_id", "month", F.col("n").alias("n_answered"), "median_s"))


# Marks that mail programs put before the subject of a reply, any number of times.
_REPLY_MARKS = r"^(?:(?:re:|aw:)[\x00-\x20]*+)*+"


def rejoin_threads(mails: DataFrame) -> DataFrame:
    """Threads with those put back that lost the link to their parent.

    A thread whose first mail is marked as a reply (``Re:``, ``AW:``) joins
    the latest thread begun before it whose first mail has the same subject
    without a mark.  Returns message_id, root_id (by links alone) and
    thread_id (the root of the thread joined, or root_id).

    Thread starts of a subject are first looked up within a day; what a day
    hands on to the next is one row.  So no task has to order all threads of
    a frequent subject.
    """
    latest = latest_versions(mails, columns=("reply_to", "subject", "archived_at")).checkpoint()
    roots = thread_roots(mails, latest=latest)
    subject = F.btrim(fold_case("subject"), F.lit(CONTROL_AND_SPACE))
    firsts = (roots.where("root_id = message_id").select("message_id")
              .join(latest.select("message_id", "archived_at", subject.alias("subject")), "message_id")
              .select("message_id", "archived_at", F.to_date("archived_at").alias("day"),
                      F.regexp_replace("subject", _REPLY_MARKS, "").alias("base"),
                      F.col("subject").rlike("^(re:|aw:)").alias("lost"))
              .where("base != ''"))
    # Of starts with one subject and time, the smallest message_id counts.
    begun = (firsts.where("NOT lost").groupBy("base", "day", "archived_at")
             .agg(F.min("message_id").alias("start")))
    days = (firsts.select("base", "day").distinct()
            .join(begun.groupBy("base", "day").agg(F.max_by("start", "archived_at").alias("last")), ["base", "day"], "left"))
    earlier = Window.partitionBy("base").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("base", "day", F.last("last", ignorenulls=True).over(earlier).alias("handed_on"))
    # At equal times the lost replies come first, as only earlier starts count.
    so_far = (Window.partitionBy("base", "day").orderBy("archived_at", F.col("start").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (firsts.where("lost").select("base", "day", "archived_at", "message_id", F.lit(None).cast("string").alias("start"))
             .unionByName(begun.withColumn("message_id", F.lit(None).cast("string")))
             .withColumn("same_day", F.last("start", ignorenulls=True).over(so_far))
             .where("message_id IS NOT NULL").join(days, ["base", "day"])
             .select(F.col("message_id").alias("root_id"), F.coalesce("same_day", "handed_on").alias("joined"))
             .where("joined IS NOT NULL").checkpoint())
    return (roots.join(found, "root_id", "left")
            .select("message_id", "root_id", F.coalesce("joined", "root_id").alias("thread_id")))
