"""Edge cases of the cleaning expressions and tokenizers."""

import pytest
from pyspark.sql import functions as F

from missive.functions import address_of, month_of, own_text, send_seconds, terms, words
from missive.functions.text import explode_terms

MONTH = [("2015-01-05-09:00:00", "2015-01"), ("2015-1", "2015-1"), ("2015--03", "2015-"),
         ("2015", None), ("2015-", None), ("", None), ("2016-01-05T09:12:44Z", "2016-01"),
         ("Tue, 05 Jan 2016 09:12:44 -0800", "Tue, 05 Jan 2016 09:12:44 -0800"), (None, None)]
ADDRESS = [("Ann Lee <a@x>", "a@x"), ("Ann <a@x>  ", "a@x"), ("Ann<a@x>", "Anna@x"),
           ("a@x (Ann)", "(Ann)"), ("Ann\t<a@x>", "Ann\ta@x"), ("", ""), ("  ", ""),
           ('"Last, First" <a@x>', "a@x")]
OWN = [("\n hi \n> q", "hi \n"), ("> q\nanswer", ""), ("a->b", "a-"),
       ("On Mon, Ann <a@x> wrote:", "On Mon, Ann <a@x"), ("", ""), (">>>", ""), (None, ""),
       ("\x00\t body \x1f", "body")]
TERMS = [("I don't\nagree", ["i", "dontagree"]), ("Café map_side", ["caf", "mapside"]),
         ("can't we'll", ["cant", "well"]), ("a\tb x-ray 3.14", ["ab", "xray", "314"]),
         ("İstanbul", ["istanbul"])]
WORDS = [("I don't\nagree", ["i", "don", "t", "agree"]), ("Café map_side", ["caf", "map_side"]),
         ("can't we'll", ["can", "t", "we", "ll"]),
         ("a\tb x-ray 3.14", ["a", "b", "x", "ray", "3", "14"]), ("İstanbul", ["i", "stanbul"]),
         ("", []), ("ß ẞ", [])]


def _apply(spark, cases, fn):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = dict(df.select("i", fn(F.col("v")).alias("out")).collect())
    return [got[i] for i in range(len(cases))]


@pytest.mark.parametrize("cases, fn", [(MONTH, month_of), (ADDRESS, address_of), (OWN, own_text),
                                       (TERMS, terms), (WORDS, words)],
                         ids=["month", "address", "own_text", "terms", "words"])
def test_expressions(spark, cases, fn):
    assert _apply(spark, cases, fn) == [expected for _, expected in cases]


def test_words_of_null_is_null(spark):
    assert _apply(spark, [(None, None)], words) == [None]


def test_stop_words_dropped_after_tokenizing(spark):
    df = spark.createDataFrame([("m", "I can't, we'll, don't the of spark")], "message_id string, t string")
    got = [r.term for r in explode_terms(df, "t", keep=["message_id"]).collect()]
    assert got == ["i", "dont", "spark"]


def test_send_seconds_strict(spark):
    cases = [("1970-01-01-00:00:10", 10), ("2015-01-05-09:00:00", 1420448400),
             ("2016-1-5-9:12:44", None), ("2015-02-30-10:00:00", None), ("2015-01-05-24:00:00", None),
             ("2015-01-05-09:00:00\n", None), ("2015-01-05", None), ("", None), (None, None)]
    assert _apply(spark, cases, send_seconds) == [e for _, e in cases]
