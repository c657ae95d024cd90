"""People who could answer a question, by what they have answered before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.functions.mail import is_reply, own_text
from missive.functions.stop_words import STOP_WORDS
from missive.functions.text import explode_terms
from missive.operators.hot_keys import with_group_value
from missive.operators.people import sender_identities
from missive.operators.store import latest_versions
from missive.operators.threads import unanswered_threads
from missive.session import written


def _text_terms(rows: DataFrame, keep: list[str]) -> DataFrame:
    """The distinct terms of subject and own text, without stop words."""
    text = F.concat_ws(" ", "subject", F.translate(own_text("body"), "\r\n\t", "   "))
    return explode_terms(rows.select(*keep, text.alias("text")), "text", keep=keep, stop_words=STOP_WORDS).distinct()


def suggest_answerers(answers: DataFrame, questions: DataFrame, k: int = 3, keywords: int = 30, experts: int = 50) -> DataFrame:
    """The ``k`` best people for each question: message_id, rank, person_id, score, terms.

    Both tables have message_id, person_id, subject and body.  The experts of a
    term are the people who used it in most answers.  A question is judged by its
    ``keywords`` rarest terms that two answers or more hold.  Each gives its
    experts ln(1 + their answers with it) * ln((answers + 1) / answers with it), so
    long experience counts as well as rare knowledge.  ``terms`` are those that
    speak for the person.  A question without such terms gets no suggestion, and
    nobody is sent their own question.

    A question meets at most ``keywords * experts`` people, however common its terms are.
    """
    used = _text_terms(answers, ["message_id", "person_id"]).groupBy("term", "person_id").agg(F.count("*").alias("n"))
    used = with_group_value(used, "term", "person_id", F.sum("n"), F.sum, "n_answers").where("n_answers > 1")
    most = Window.partitionBy("term").orderBy(F.desc("n"), "person_id")
    known = written(used.withColumn("place", F.row_number().over(most)).where(F.col("place") <= experts), "term-experts")
    n_answers = answers.select(F.count("*")).scalar()

    asked = _text_terms(questions, ["message_id", "person_id"]).withColumnRenamed("person_id", "asker")
    rarest = Window.partitionBy("message_id").orderBy("n_answers", "term")
    asked = (asked.join(known.where("place = 1").select("term", "n_answers"), "term")
             .withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= keywords).select("message_id", "asker", "term"))
    weight = F.log1p("n") * F.log((n_answers + 1) / F.col("n_answers"))
    scored = (asked.join(known, "term").where(~F.col("asker").eqNullSafe(F.col("person_id")))
              .groupBy("message_id", "person_id").agg(F.round(F.sum(weight), 6).alias("score"), F.sort_array(F.collect_list("term")).alias("terms")))
    best = Window.partitionBy("message_id").orderBy(F.desc("score"), "person_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("message_id", "rank", "person_id", "score", "terms"))


def with_people(mails: DataFrame) -> DataFrame:
    """The latest version of every mail, with the person who sent it."""
    people = written(sender_identities(mails).select("sender", "person_id"), "people")
    return latest_versions(mails, columns=("sender", "subject", "body", "reply_to", "archived_at")).join(people, "sender")


def is_question() -> F.Column:
    """A mail asks something if its subject says so or its own words have a question mark."""
    return F.coalesce(F.upper("subject").contains("[QUESTION]") | F.col("subject").contains("?"), F.lit(False)) | own_text("body").contains("?")


def answerer_suggestions(mails: DataFrame) -> DataFrame:
    """People who could answer each question that nobody has replied to."""
    sent = written(with_people(mails), "mails-with-people")
    open_questions = sent.where(is_question()).join(unanswered_threads(mails).select("message_id"), "message_id", "left_semi")
    return suggest_answerers(sent.where(is_reply("reply_to") & F.col("person_id").isNotNull()), open_questions)
