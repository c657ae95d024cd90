"""Finding the mail that a mail quotes, by the text of its quoted lines.

Every line of every mail is looked up in an inverted index of quoted lines, and
the mails that hold a line vote for themselves.  A line that few mails hold says
more than a greeting, so a vote counts as one over the number of its holders.

Lines that more than RARE mails hold would pair all their holders with all
mails that quote them.  They are looked up together with the line before them
instead, or the line after, as two neighbouring lines are much rarer; what is
still frequent then says nothing about the source.  So a line gives at most RARE
votes, and no task meets all holders of a frequent line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missive.operators.store import latest_versions
from missive.session import written

RARE = 100
# Characters of a line that are looked up if the last quoted line may be cut short.
CUT = 20


def _hash(text: Column) -> Column:
    return F.xxhash64(text)


def _keys(lines: Column, cut: bool) -> Column:
    """Hashes that two texts share if they share a line, two neighbouring lines or the beginning of a line."""
    pairs = F.transform(lines, lambda line, i: F.when(i > 0, F.xxhash64(F.lit("pair"), F.get(lines, i - 1), line)))
    begins = F.filter(F.slice(lines, -1, 1) if cut else lines, lambda line: F.length(line) >= CUT)
    begins = F.transform(begins, lambda line: F.xxhash64(F.lit("begin"), F.left(line, F.lit(CUT))))
    return F.array_distinct(F.array_compact(F.concat(F.transform(lines, _hash), pairs, begins)))


def quote_sources(mails: DataFrame) -> DataFrame:
    """message_id and source_id, the mail quoted, for every mail with a quoted line.

    Quoted lines begin with ``>``.  What follows, without one leading space, is
    a line of the mail quoted, which may be a quote itself.  The last one may be
    cut short.  ``source_id`` is null if no other mail holds any of the lines.
    Of mails with equal votes, the one archived last before the quoting mail wins:
    later mails that quote the same passage hold its lines as quotes of quotes.
    """
    latest = latest_versions(mails, columns=("body", "archived_at"))
    lines = F.split("body", "\n", -1)
    quoted = F.transform(F.filter(lines, lambda line: line.startswith(">")), lambda line: F.regexp_replace(line, "^> ?", ""))
    full = lambda name: F.filter(name, lambda line: F.trim(line) != "")
    rows = written(latest.select("message_id", "archived_at", full(quoted).alias("quoted"), full(lines).alias("lines"),
                                 F.exists(lines, lambda line: line.startswith(">")).alias("quotes")), "mail-lines")
    asked = rows.where("quotes").select("message_id", F.col("archived_at").alias("asked_at"), F.explode(_keys(F.col("quoted"), cut=True)).alias("key"))
    held = (rows.select(F.col("message_id").alias("source_id"), "archived_at", F.explode(_keys(F.col("lines"), cut=False)).alias("key"))
            .join(asked.select("key").distinct(), "key", "left_semi"))
    rare = written(held.groupBy("key").agg(F.count("*").alias("holders")).where(F.col("holders") <= RARE + 1), "quoted-lines")
    held = written(held.join(rare, "key"), "line-holders")
    votes = (asked.join(held, "key").where("message_id != source_id")
             .groupBy("message_id", "source_id").agg(F.sum(1 / F.col("holders")).alias("votes"), F.count("*").alias("n"),
                                                     F.first("archived_at").alias("archived_at"), F.first("asked_at").alias("asked_at")))
    earlier = F.col("archived_at") <= F.col("asked_at")
    best = votes.groupBy("message_id").agg(F.max_by("source_id", F.struct(
        earlier.alias("earlier"), F.round("votes", 9).alias("votes"), "archived_at", "source_id")).alias("source_id"))
    # Hashes of beginnings say too little about a line cut short, so the mail chosen has to hold what is quoted.
    sure = (best.join(rows.select("message_id", "quoted"), "message_id").join(rows.select(F.col("message_id").alias("source_id"), "lines"), "source_id")
            .where(F.arrays_overlap("quoted", "lines") | F.exists("lines", lambda line: line.startswith(F.element_at("quoted", -1))))
            .select("message_id", "source_id"))
    return rows.where("quotes").select("message_id").join(sure, "message_id", "left")
