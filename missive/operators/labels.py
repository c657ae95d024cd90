"""Human topic labels: resolving conflicts and measuring agreement.

Categories are normalised (spaces trimmed at both ends, lower-cased) and
exact repeated label rows count once.  The number of categories a mail
can carry is bounded by the category vocabulary, so gathering them per
mail is bounded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.mail import fold_case


def normalised_votes(labels: DataFrame) -> DataFrame:
    """Distinct (message_id, annotator, category) votes."""
    return (labels.select("message_id", "annotator",
                          fold_case(F.trim("category")).alias("category"))
            .dropDuplicates())


def resolve_labels(labels: DataFrame) -> DataFrame:
    """One category per labelled mail: the strict majority vote, else null."""
    per_category = (normalised_votes(labels).groupBy("message_id", "category")
                    .agg(F.count("*").alias("votes")))
    per_mail = (per_category.groupBy("message_id")
                .agg(F.sum("votes").alias("n_votes"),
                     F.max("votes").alias("top"),
                     F.count("*").alias("n_categories"),
                     F.collect_list(F.struct("votes", "category")).alias("tally")))
    winners = F.filter("tally", lambda t: t["votes"] == F.col("top"))
    return per_mail.select(
        "message_id",
        F.when(F.size(winners) == 1, winners[0]["category"]).alias("category"),
        "n_votes",
        (F.col("n_categories") == 1).alias("agreed"))


def annotator_agreement(labels: DataFrame) -> DataFrame:
    """Per annotator pair: mails labelled by both and how often they agree.

    Pairs are formed per mail among the annotators who labelled it; the
    annotator population is small and fixed, so each mail yields a bounded
    number of pairs.
    """
    sets = (normalised_votes(labels).groupBy("message_id", "annotator")
            .agg(F.collect_set("category").alias("cats")))
    a = sets.select("message_id", F.col("annotator").alias("annotator_a"),
                    F.col("cats").alias("cats_a"))
    b = sets.select("message_id", F.col("annotator").alias("annotator_b"),
                    F.col("cats").alias("cats_b"))
    pairs = (a.join(b, "message_id").where(F.col("annotator_a") < F.col("annotator_b"))
             .select("annotator_a", "annotator_b",
                     F.arrays_overlap("cats_a", "cats_b").alias("agree")))
    return (pairs.groupBy("annotator_a", "annotator_b")
            .agg(F.count("*").alias("n_common"), F.count_if("agree").alias("n_agree"))
            .withColumn("agree_rate", F.col("n_agree").cast("double") / F.col("n_common")))
