"""Tokenizers for text lines and mail bodies.

Two tokenizers exist on purpose, because they give different results:

* ``words`` (word counts): lower-case, then every maximal run of a-z, 0-9
  and '_'; everything else separates words ("don't" -> "don", "t").
* ``terms`` (TF-IDF): lower-case, *delete* every character except a-z, 0-9
  and the space, then split on spaces ("don't" -> "dont"; a newline glues
  the words around it).

Both return arrays built by JVM regular expressions, so a later
``explode`` stays inside generated code; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.functions.mail import fold_case
from missive.functions.stop_words import STOP_WORDS

WORD_RUN = "[a-z0-9_]+"
NOT_TERM_CHAR = "[^a-z0-9 ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of words of a text; null text gives null (no words)."""
    return F.regexp_extract_all(fold_case(_col(text)), F.lit(WORD_RUN), 0)


def terms(text: Column | str) -> Column:
    """Array of terms of a text (deleting tokenizer), stop words kept."""
    kept = F.regexp_replace(fold_case(_col(text)), NOT_TERM_CHAR, "")
    # Only a-z, 0-9 and spaces remain, so splitting on the literal space (a
    # fast path, no regular expression) and dropping empty pieces gives the
    # maximal runs of term characters.
    return F.array_remove(F.split(kept, " "), "")


def is_stop_word(term: Column | str, stop_words=STOP_WORDS) -> Column:
    return _col(term).isin(list(stop_words))


def explode_words(df: DataFrame, column: str = "value", keep: list[str] | None = None,
                  out: str = "word") -> DataFrame:
    """One row per word occurrence, carrying the ``keep`` columns."""
    keep = keep or []
    return df.select(*keep, F.explode(words(column)).alias(out))


def explode_terms(df: DataFrame, column: str, keep: list[str] | None = None,
                  stop_words=STOP_WORDS, out: str = "term") -> DataFrame:
    """One row per non-stop term occurrence, carrying the ``keep`` columns."""
    keep = keep or []
    exploded = df.select(*keep, F.explode(terms(column)).alias(out))
    if stop_words:
        exploded = exploded.where(~is_stop_word(out, stop_words))
    return exploded
