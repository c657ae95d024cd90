"""Times during which a branch's build was broken, from the build robot's mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.operators.store import latest_versions

BUILD = r"^Build #[0-9]+ of ([^\x00-\x20]+) (FAILED|was fixed)"


def _stretches(rows: DataFrame, within: list[str]) -> DataFrame:
    """Merge rows up to each fix into one; ``within`` are the columns that rows have in common."""
    # The rows after a fix begin a new stretch.
    earlier = Window.partitionBy(*within).orderBy("at", "id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("stretch", F.coalesce(F.count("fixed_at").over(earlier), F.lit(0)))
            .groupBy(*within, "stretch")
            .agg(F.min("broken_at").alias("broken_at"), F.max("fixed_at").alias("fixed_at"), F.sum("n_failures").alias("n_failures"),
                 F.min(F.struct("at", "id")).alias("first")))


def build_outages(mails: DataFrame) -> DataFrame:
    """One row per outage: branch, broken_at, fixed_at, n_failures, duration_s.

    An outage runs from a branch's first failure since its last fix to its next
    fix; fixed_at and duration_s are null while it lasts.  Mails are put in
    order day by day.  Only a day's first stretch and one still open at its end
    can belong to an outage of several days, so a branch with very many builds
    brings no more than two rows a day to the step that joins them.
    """
    first = mails.groupBy("message_id").agg(F.min("archived_at").alias("at"))
    builds = (latest_versions(mails, columns=("body",))
              .select(F.col("message_id").alias("id"), F.regexp_extract("body", BUILD, 1).alias("branch"),
                      F.regexp_extract("body", BUILD, 2).alias("state")).where("branch != ''"))
    failed = F.col("state") == "FAILED"
    builds = (builds.join(first.withColumnRenamed("message_id", "id"), "id")
              .select("branch", F.to_date("at").alias("day"), "at", "id", F.when(failed, F.col("at")).alias("broken_at"),
                      F.when(~failed, F.col("at")).alias("fixed_at"), failed.cast("long").alias("n_failures")))
    daily = _stretches(builds, ["branch", "day"])
    whole = (F.col("stretch") > 0) & F.col("fixed_at").isNotNull()
    joined = _stretches(daily.where(~whole).select("branch", "first.at", "first.id", "broken_at", "fixed_at", "n_failures"), ["branch"])
    columns = ["branch", "broken_at", "fixed_at", "n_failures"]
    seconds = F.timestamp_diff("SECOND", F.col("broken_at"), F.col("fixed_at"))
    return (daily.where(whole).select(columns).unionByName(joined.select(columns)).where("n_failures > 0")
            .select(*columns, seconds.cast("long").alias("duration_s")))
