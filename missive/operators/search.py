"""Finding mails by what they say: search phrases and tracker issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.functions.stop_words import STOP_WORDS
from missive.functions.text import explode_terms
from missive.operators import terms
from missive.operators.store import latest_versions
from missive.operators.threads import thread_roots
from missive.session import written

# KEY-NUMBER that is no part of a longer name, such as ABC-12 in "see (ABC-12)."
ISSUE = r"(?<![A-Za-z0-9_-])[A-Z][A-Z0-9_]+-[1-9][0-9]*(?![A-Za-z0-9_-])"


def search_mails(mails: DataFrame, phrases: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` mails that match each phrase best: phrase, rank, message_id, subject, score.

    A mail's score is the sum of its TF-IDF values for the phrase's distinct
    terms, rounded to 6 decimals; ties go to the smaller message_id.  Only the
    phrases' terms are counted and joined, and each task ranks its own mails
    before the best of them meet, so a frequent term costs no large sort.
    """
    spark = mails.sparkSession
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    # As small as the phrases that the caller gives.
    asked = F.broadcast(explode_terms(asked, "phrase", keep=["phrase"], stop_words=STOP_WORDS).distinct())
    found = terms.mail_terms(mails).join(asked.select("term").distinct().hint("broadcast"), "term", "left_semi")
    stats = terms.with_document_frequency(terms.term_frequency(found))
    scored = (terms.score_terms(terms.with_corpus_size(stats, mails)).join(asked, "term")
              .groupBy("phrase", "message_id").agg(F.round(F.sum("tfidf"), 6).alias("score")))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "message_id")
    hits = written(scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "hits")
    # At most k rows a phrase.
    subjects = latest_versions(mails.join(F.broadcast(hits.select("message_id")), "message_id", "left_semi"), columns=("subject",))
    return hits.join(subjects, "message_id").select("phrase", "rank", "message_id", "subject", "score")


def issue_discussions(mails: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """The threads that mention each tracker issue: issue, root_id, n_mails, first_archived_at.

    Subjects and whole bodies are read, quoted text included.  ``keys`` limits
    the result to issues of these trackers.  Mails without a thread are left out.
    """
    latest = latest_versions(mails, columns=("subject", "body", "archived_at"))
    text = F.concat_ws("\n", "subject", "body")
    issues = latest.select("message_id", "archived_at",
                           F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ISSUE), 0))).alias("issue"))
    if keys is not None:
        issues = issues.where(F.regexp_extract("issue", "^(.*)-", 1).isin(list(keys)))
    roots = thread_roots(mails).where("root_id IS NOT NULL").select("message_id", "root_id")
    return (issues.join(roots, "message_id").groupBy("issue", "root_id")
            .agg(F.count("*").alias("n_mails"), F.min("archived_at").alias("first_archived_at")))
