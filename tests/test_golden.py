"""The eight-mail archive and the four-line word count, end to end.

The archive is written as a gzip file with the record and field delimiters
and read back through the text source, so framing, cleaning, the reply
self-join and TF-IDF are all exercised together.  Mails and addresses are
made up for the test.
"""

import gzip
import os
from collections import Counter

import pytest

from missive.operators.mails import count_by_month_address
from missive.operators.replies import reply_edges
from missive.operators.terms import tf_idf
from missive.operators.words import doc_word_stats, word_count
from missive.sources.archive import FIELD_SEP, RECORD_SEP, read_records

MAILS = [
    ["m1", "2015-01-05-09:00:00", "Ann Lee <ann@x.org>", "s", "Spark joins, spark scales.", "null"],
    ["m2", "2015-01-06-10:00:00", "Bob <bob@x.org>", "s", "Joins can't spill\n> Spark joins", "m1"],
    ["m3", "2015-01-07-11:00:00", "ann@x.org", "s", "I don't\nagree", "m2"],
    ["m4", "2015-02-01-08:00:00", "Ann Lee <ann@x.org> ", "s", "> quoted\nspark below", "m3"],
    ["m5", "2015-02-02-08:00:00", "Bob <bob@x.org>", "s", "Café map_side a->b spark", "m3"],
    ["m6", "2015-02-03-08:00:00", "<bob@x.org>", "s", "the and of", "m4"],
    ["m7", "2015-02-04-08:00:00", "Bob <BOB@x.org>", "s", "spark 42", "m6"],
    ["m8", "2016-01-01-08:00:00", "cy@x.org (Cy)", "s", "", "gone"],
]


def _archive(tmp_path):
    path = os.path.join(tmp_path, "mails.gz")
    text = RECORD_SEP.join(FIELD_SEP.join(m) for m in MAILS) + RECORD_SEP + "\n"
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_mail_count(spark, tmp_path):
    mails = read_records(spark, _archive(tmp_path), mask="011")
    assert _rows(count_by_month_address(mails)) == Counter([
        ("2015-01", "ann@x.org", 2), ("2015-01", "bob@x.org", 1), ("2015-02", "ann@x.org", 1),
        ("2015-02", "bob@x.org", 2), ("2015-02", "BOB@x.org", 1), ("2016-01", "(Cy)", 1)])


def test_reply_graphs(spark, tmp_path):
    mails = read_records(spark, _archive(tmp_path), mask="101001")
    assert _rows(reply_edges(mails, include_roots=False)) == Counter([
        ("ann@x.org", "bob@x.org", 1), ("bob@x.org", "ann@x.org", 2), ("BOB@x.org", "bob@x.org", 1)])
    assert _rows(reply_edges(mails, include_roots=True)) == Counter([
        ("ann@x.org", "bob@x.org", 1), ("bob@x.org", "ann@x.org", 3), ("BOB@x.org", "bob@x.org", 1)])


def test_tf_idf(spark, tmp_path):
    mails = read_records(spark, _archive(tmp_path), mask="10001")
    assert _rows(tf_idf(mails)) == Counter([
        ("m1", "spark", 8.0), ("m1", "joins", 4.0), ("m1", "scales", 8.0), ("m2", "joins", 4.0),
        ("m2", "spill", 8.0), ("m3", "i", 8.0), ("m3", "dontagree", 8.0), ("m5", "caf", 8.0),
        ("m5", "mapside", 8.0), ("m7", "spark", 4.0), ("m7", "42", 8.0)])


def test_word_count(spark):
    lines = spark.createDataFrame([("Mail_lists don't sleep, do they?",), ("They DON'T: lists of 2 lists",),
                                   ("Re: sleep",), ("- -",), (None,)], "value string")
    assert dict(word_count(lines).collect()) == {"don": 2, "t": 2, "they": 2, "lists": 2, "sleep": 2, "mail_lists": 1,
                                                 "do": 1, "of": 1, "2": 1, "re": 1}


def test_short_record_fails_every_query(spark, tmp_path):
    path = os.path.join(tmp_path, "short.archive")
    with open(path, "w", encoding="utf-8") as file:
        file.write(FIELD_SEP.join(["id", "2015-01-05"]) + RECORD_SEP)
    with pytest.raises(Exception, match="too short"):
        read_records(spark, path).count()
    assert read_records(spark, path, on_malformed="drop").count() == 0


def test_null_lines_have_no_words(spark):
    lines = spark.createDataFrame([("d", "a b a"), ("d", None)], "doc_name string, value string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert [tuple(r) for r in doc_word_stats(lines).collect()] == [("d", 2, 1, 3, 2)]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_step_by_step_pipelines_equal_the_jobs(spark, small):
    from pyspark.sql import functions as F

    from missive.functions.text import explode_terms
    from missive.operators.mails import strip_quoted, with_address, with_month
    from missive.operators.replies import count_edges, drop_self_replies, reply_pairs
    from missive.operators.terms import (distinct_terms, document_frequency, score_terms,
                                         term_frequency, term_stats, with_corpus_size)
    from missive.sources.tables import read_table

    mails = read_table(spark, small, "mail_archive")
    monthly = (mails.transform(with_month).transform(with_address)
               .groupBy("month", "address").agg(F.count("*").alias("n_mails")))
    assert _rows(monthly) == _rows(count_by_month_address(mails))
    for roots in (False, True):
        edges = count_edges(drop_self_replies(reply_pairs(mails, include_roots=roots)))
        assert _rows(edges) == _rows(reply_edges(mails, include_roots=roots))
    terms = explode_terms(mails.transform(strip_quoted), "own_text", keep=["message_id"])
    tf = term_frequency(terms)
    df = document_frequency(distinct_terms(terms).withColumn("tf", F.lit(1)))
    scores = score_terms(with_corpus_size(term_stats(tf, df), mails))
    assert _rows(scores) == _rows(tf_idf(mails))
