"""The cleaning rules on random text, against plain-Python versions of them.

The strings are generated for the test from an alphabet rich in the
characters the rules treat specially.
"""

import random
import re


from missive.functions import address_of, month_of, own_text, terms, words
from missive.functions.stop_words import STOP_WORDS

ALPHABET = list("ab Z09_-<>'.,\t\n\r#|/:@()\"") + ["\x00", "\x1f", "İ", "ß", "é", "Ω", "字", " ", " "]


def _month(s):
    if s is None or not re.search("-[^-]", s, flags=re.S):
        return None
    return "-".join(s.split("-")[:2])


def _address(s):
    return s.rstrip(" ").split(" ")[-1].replace("<", "").replace(">", "")


def _own(s):
    if s is None:
        return ""
    return s.strip("".join(chr(c) for c in range(0x21))).split(">")[0]


def _words(s):
    return None if s is None else re.findall("[a-z0-9_]+", s.lower())


def _terms(s):
    return [t for t in re.sub("[^a-z0-9 ]", "", s.lower()).split(" ") if t]


def test_rules_match_python_on_random_strings(spark):
    rnd = random.Random(11)
    samples = ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 30))) for _ in range(600)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    got = {r.i: r for r in df.select(
        "i", month_of("s").alias("month"), address_of("s").alias("address"),
        own_text("s").alias("own"), words("s").alias("words"), terms("s").alias("terms")).collect()}
    for i, s in enumerate(samples):
        row = got[i]
        assert row.month == _month(s), s
        assert row.address == _address(s), s
        assert row.own == _own(s), s
        assert row.words == _words(s), s
        assert row.terms == _terms(s), s
    assert len(set(STOP_WORDS)) == 292
