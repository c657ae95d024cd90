"""The order in which an archive page shows the mails of a thread.

Every reply stands below the mail it answers, with all replies to itself before
the next reply to that mail.  This is the order in which a walk around the
reply tree enters the mails (its Euler tour).  A walk visits each mail twice, and
each visit knows the one before it: from a mail's first reply back to the mail,
from a later reply back to where the one before was left.  Counting the mails
entered up to a visit is then a ranking of linked lists.  Pointer doubling does it
in about log2(length) rounds, as each round a visit takes over the count and the
pointer of the visit that it points to.

Every visit is pointed to by one other at most, so no key is frequent in these
joins, and neither a deep thread nor a mail with very many replies meets in a task.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.operators.store import latest_versions
from missive.operators.threads import thread_roots
from missive.session import written


def list_ranks(items: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Sum ``n`` from the beginning of each linked list up to each of its items.

    ``items`` has item, before (the item in front, null for the first) and n.
    """
    items = written(items, "list-items")
    done, pending = [items.where("before IS NULL")], items.where("before IS NOT NULL")
    for _ in range(max_rounds):
        if pending.isEmpty():
            break
        known = functools.reduce(DataFrame.unionByName, [*done, pending]).toDF("before", "further", "more")
        moved = written(pending.join(known, "before")
                        .select("item", F.col("further").alias("before"), (F.col("n") + F.col("more")).alias("n")), "list-items")
        done.append(moved.where("before IS NULL"))
        pending = moved.where("before IS NOT NULL")
    else:
        raise RuntimeError(f"lists not ranked after {max_rounds} rounds")
    return functools.reduce(DataFrame.unionByName, done).select("item", "n")


def _siblings(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each reply the one before it to the same mail, and for each mail its last reply.

    Replies are ordered within a day, and a day hands on its last one, so that no
    task has to order all replies to a mail.
    """
    order = ("archived_at", "message_id")
    day = Window.partitionBy("parent", "day").orderBy(*order)
    replies = replies.withColumn("day", F.to_date("archived_at"))
    lasts = replies.groupBy("parent", "day").agg(F.max_by("node", F.struct(*order)).alias("last"))
    handed = lasts.select("parent", "day", F.lag("last").over(Window.partitionBy("parent").orderBy("day")).alias("day_before"))
    first = replies.withColumn("same_day", F.lag("node").over(day))
    later = first.where("same_day IS NOT NULL").select("node", "parent", F.col("same_day").alias("sibling"))
    opening = first.where("same_day IS NULL").join(handed, ["parent", "day"]).select("node", "parent", F.col("day_before").alias("sibling"))
    return later.unionByName(opening), lasts.groupBy("parent").agg(F.max_by("last", "day").alias("last"))


def reading_order(mails: DataFrame) -> DataFrame:
    """root_id, position (from 1), message_id and depth of every mail in a thread.

    Replies to a mail are ordered by the archive time of their latest version,
    then by message_id.  Mails that lead into a circle of replies have no thread
    and are left out.
    """
    latest = written(latest_versions(mails, columns=("reply_to", "archived_at")), "latest-versions")
    roots = thread_roots(mails, latest=latest).where("root_id IS NOT NULL")
    rows = (roots.join(latest, "message_id")
            .select(F.monotonically_increasing_id().alias("node"), "message_id", "root_id", "depth", "archived_at",
                    F.when(F.col("message_id") != F.col("root_id"), F.col("reply_to")).alias("reply_to")))
    rows = written(rows, "thread-mails")
    parents = rows.select(F.col("message_id").alias("reply_to"), F.col("node").alias("parent"))
    replies = written(rows.where("reply_to IS NOT NULL").join(parents, "reply_to").select("node", "parent", "message_id", "archived_at"), "thread-replies")
    siblings, lasts = _siblings(replies)

    # Visit 2 * node enters a mail, visit 2 * node + 1 leaves it.
    enter, leave = (lambda c: 2 * F.col(c)), (lambda c: 2 * F.col(c) + 1)
    visits = (siblings.select(enter("node").alias("item"), F.coalesce(leave("sibling"), enter("parent")).alias("before"), F.lit(1).alias("n"))
              .unionByName(rows.where("reply_to IS NULL").select(enter("node").alias("item"), F.lit(None).cast("long").alias("before"), F.lit(1).alias("n")))
              .unionByName(rows.join(lasts, rows.node == lasts.parent, "left")
                           .select(leave("node").alias("item"), F.coalesce(leave("last"), enter("node")).alias("before"), F.lit(0).alias("n"))))
    positions = (list_ranks(visits.withColumn("n", F.col("n").cast("long"))).where("item % 2 = 0")
                 .select(F.expr("item div 2").alias("node"), F.col("n").alias("position")))
    return rows.join(positions, "node").select("root_id", "position", "message_id", "depth")
