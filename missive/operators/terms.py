"""Term statistics of mail texts: term frequency, document frequency, TF-IDF.

Terms come from each mail's own text (quoted tail cut off) through the
deleting tokenizer, minus the stop words.  The score is

    tfidf = double(tf) * N / df

with tf the term's occurrences over all rows sharing a message id, df the
number of distinct message ids holding the term and N the number of
archive rows (all of them, duplicates and empty bodies included).  There
is no logarithm, smoothing or normalisation.

Plan shape: the corpus is tokenized once.  ``tf`` is a partial+final
aggregation on (message_id, term); ``df`` is derived from ``tf`` (each of
its rows is one distinct (mail, term) pair) so the tokenizer is not run a
second time; N is a scalar subquery evaluated once and inlined as a
literal, not a cross join.  tf and df meet by term and a hash of the mail,
so a term that a third of all mails hold is spread over tasks; adaptive
execution broadcasts df when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missive.functions.mail import calendar_month, own_text
from missive.functions.stop_words import STOP_WORDS
from missive.functions.text import explode_terms
from missive.operators.hot_keys import with_group_value


def mail_terms(mails: DataFrame, stop_words=STOP_WORDS, keep: list[str] | None = None) -> DataFrame:
    """One row per term occurrence of each row's own text."""
    keep = keep or ["message_id"]
    prepared = mails.select(*keep, own_text("body").alias("own_text"))
    return explode_terms(prepared, "own_text", keep=keep, stop_words=stop_words)


def drop_stop_words(terms: DataFrame, column: str = "term", words=STOP_WORDS) -> DataFrame:
    """Drop rows whose term is a stop word (one set-membership test)."""
    return terms.where(~F.col(column).isin(list(words)))


def distinct_terms(terms: DataFrame) -> DataFrame:
    """Distinct (message_id, term) pairs."""
    return terms.dropDuplicates(["message_id", "term"])


def term_frequency(terms: DataFrame) -> DataFrame:
    """tf per (message_id, term), rows sharing an id adding up."""
    return terms.groupBy("message_id", "term").agg(F.count("*").alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """df per term: distinct message ids holding it (one tf row each)."""
    return tf.groupBy("term").agg(F.count_if(F.col("tf") > 0).alias("df"))


def corpus_size(mails: DataFrame) -> Column:
    """N, the number of archive rows, as a lazily evaluated scalar."""
    return mails.select(F.count("*")).scalar()


def term_stats(tf: DataFrame, df: DataFrame) -> DataFrame:
    """(message_id, term, tf, df): each term frequency with its document frequency."""
    return tf.join(df, "term", "inner").select("message_id", "term", "tf", "df")


def with_corpus_size(stats: DataFrame, mails: DataFrame) -> DataFrame:
    """Add N, the number of archive rows, as the column n_docs."""
    return stats.withColumn("n_docs", corpus_size(mails))


def score_terms(stats: DataFrame) -> DataFrame:
    """tfidf = double(tf) * n_docs / df, in that order; no logarithm."""
    return stats.select("message_id", "term",
                        (F.col("tf").cast("double") * F.col("n_docs") / F.col("df"))
                        .alias("tfidf"))


def with_document_frequency(tf: DataFrame) -> DataFrame:
    """Add df, the number of distinct message ids holding the term, to each term frequency."""
    return with_group_value(tf, "term", "message_id", F.count_if(F.col("tf") > 0), F.sum, "df")


def tf_idf(mails: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """TF-IDF scores of every (message_id, term) of the archive."""
    stats = with_document_frequency(term_frequency(mail_terms(mails, stop_words)))
    return score_terms(with_corpus_size(stats, mails))


def document_frequency_table(mails: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """df per term with the corpus size N on every row."""
    tf = term_frequency(mail_terms(mails, stop_words))
    return document_frequency(tf).select("term", "df", corpus_size(mails).alias("n_docs"))


def _posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per term with its distinct ids, from rows sorted by term and id."""
    def rows(terms, ids):
        return pa.RecordBatch.from_arrays([terms, ids, ids.value_lengths().cast(pa.int64())], ["term", "message_ids", "n"])

    def changes(column, before):
        changed = pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy(zero_copy_only=False)
        return np.concatenate([[column[0] != before], changed])

    # The last term so far, whose ids may go on in the next batch.
    term, last_id, parts = None, None, []

    def finished():
        ids = pa.concat_arrays(parts)
        return rows(pa.array([term.as_py()], term.type), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids))

    for batch in batches:
        if not batch.num_rows:
            continue
        terms, ids = batch.column("term"), batch.column("message_id")
        new_term = changes(terms, term)
        kept = (new_term | changes(ids, last_id)) & ids.is_valid().to_numpy(zero_copy_only=False)
        last_id, ids = ids[-1], ids.filter(pa.array(kept))
        starts = np.flatnonzero(new_term)
        if not len(starts):
            parts.append(ids)
            continue
        offsets = np.concatenate([[0], np.cumsum(kept)])[starts].astype(np.int32)
        if term is not None:
            parts.append(ids[:offsets[0]])
            yield finished()
        if len(starts) > 1:
            yield rows(terms.take(pa.array(starts[:-1])), pa.ListArray.from_arrays(pa.array(offsets), ids))
        term, parts = terms[int(starts[-1])], [ids[offsets[-1]:]]
    if term is not None:
        yield finished()


def term_index(mails: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Inverted index: each term with the sorted distinct ids holding it.

    The posting list of a term is assembled in one row, as the index format
    requires.  Terms and ids are sorted first, which can use the disk, so that
    a task holds the list of one term at a time and not of all its terms.
    """
    pairs = mail_terms(mails, stop_words).select("term", "message_id")
    return (pairs.repartition("term").sortWithinPartitions("term", "message_id")
            .mapInArrow(_posting_lists, "term string, message_ids array<string>, n bigint"))


def term_postings(mails: DataFrame, stop_words=STOP_WORDS, block_size: int = 10_000) -> DataFrame:
    """Inverted index in blocks, for terms that any number of mails hold.

    A term's mails are dealt into as many blocks of about ``block_size`` ids as
    it needs, by a hash of the id.  Returns term, block, message_ids (sorted)
    and n; the blocks of a term together hold each of its ids once.
    """
    tf = with_document_frequency(term_frequency(mail_terms(mails, stop_words)))
    block = F.pmod(F.xxhash64("message_id"), F.ceil(F.col("df") / block_size)).cast("int")
    return (tf.groupBy("term", block.alias("block"))
            .agg(F.sort_array(F.collect_list("message_id")).alias("message_ids"), F.count("*").alias("n")))


def top_terms_per_mail(scores: DataFrame, k: int = 5) -> DataFrame:
    """The k best-scoring terms of every mail (ties broken by term)."""
    w = Window.partitionBy("message_id").orderBy(F.col("tfidf").desc(), F.col("term"))
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("message_id", F.col("rank").cast("int").alias("rank"), "term", "tfidf"))


def monthly_term_mails(mails: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Distinct (archive month, term, message_id) triples."""
    rows = mails.select("message_id", calendar_month("archived_at").alias("month"), "body")
    terms = mail_terms(rows, stop_words, keep=["month", "message_id"])
    return terms.groupBy("month", "term", "message_id").agg(F.count("*").alias("n"))


def top_terms_per_month(mails: DataFrame, k: int = 20, stop_words=STOP_WORDS) -> DataFrame:
    """Per archive month, the k terms used in the most distinct mails."""
    counts = (monthly_term_mails(mails, stop_words).groupBy("month", "term")
              .agg(F.count("*").alias("n_mails")))
    w = Window.partitionBy("month").orderBy(F.col("n_mails").desc(), F.col("term"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "term", "n_mails"))


def vocabulary_growth(mails: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Per archive month: distinct terms used and terms seen for the first time."""
    pairs = (mail_terms(mails.select("message_id", "body",
                                     calendar_month("archived_at").alias("month")),
                        stop_words, keep=["month"])
             .groupBy("month", "term").agg(F.count("*").alias("n")))
    # A term has one row a month here, so its window stays small.
    first = F.min("month").over(Window.partitionBy("term"))
    used = (pairs.withColumn("first", first).groupBy("month")
            .agg(F.count("*").alias("n_terms"), F.count_if(F.col("month") == F.col("first")).alias("n_new")))
    months = mails.select(calendar_month("archived_at").alias("month")).distinct()
    zero = F.lit(0).cast("bigint")
    return (months.join(used, "month", "left")
            .select("month", F.coalesce("n_terms", zero).alias("n_terms"),
                    F.coalesce("n_new", zero).alias("n_new")))
