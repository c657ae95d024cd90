"""Latent topics of texts (LDA), fitted by expectation maximisation.

Every round passes over the texts where they are: a task finds each text's
topic counts for the current topics and adds up how often each term falls to
each topic.  Only these sums are shuffled, so a round costs time in proportion
to the texts, and what it sends is bounded by the number of term columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pseudo-counts of each topic in a text (50 / k) and of each term in a topic.
TEXT_PRIOR = 50.0
TERM_PRIOR = 0.1
# Terms worked on at a time, which bounds a task's memory for texts of any length.
PIECE_TERMS = 1 << 16
# A text's topic counts are settled when none moves by more than this share of its terms.
SETTLED = 0.01


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with few terms together: the rows, their terms and each row's number of terms."""
    ends = np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // PIECE_TERMS)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(ends)]):
        rows = batch.slice(start, end - start)
        column = rows.column("terms")
        yield rows, column.flatten().to_numpy(), column.value_lengths().to_numpy()


def _shares(terms: np.ndarray, sizes: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much of each term falls to each topic, and the sums of these by text; every text has terms."""
    k = chances.shape[1]
    starts = np.cumsum(sizes) - sizes
    by_topic = np.ascontiguousarray(chances[terms].T)
    counts = np.tile(sizes / k, (k, 1))
    while True:
        shares = by_topic * np.repeat(counts + TEXT_PRIOR / k, sizes, axis=1)
        shares /= shares.sum(axis=0)
        before, counts = counts, np.add.reduceat(shares, starts, axis=1)
        if np.all(np.abs(counts - before) <= SETTLED * sizes):
            return shares, counts


def _term_counts(texts: DataFrame, chances: np.ndarray) -> np.ndarray:
    """How often each term falls to each topic in all ``texts``, given each topic's chances of a term."""
    features, k = chances.shape
    sent = texts.sparkSession.sparkContext.broadcast(chances)
    names = [f"topic_{i}" for i in range(k)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, features))
        for batch in batches:
            for _, terms, sizes in _pieces(batch):
                for own, shares in zip(sums, _shares(terms, sizes, sent.value)[0]):
                    own += np.bincount(terms, shares, features)
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *map(pa.array, sums[:, used])], ["term", *names])

    parts = texts.select("terms").mapInArrow(count, "term int, " + ", ".join(f"{name} double" for name in names))
    rows = parts.groupBy("term").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    sent.destroy()
    counts = np.zeros((features, k))
    counts[rows["term"].to_numpy()] = np.column_stack([rows[name].to_numpy() for name in names])
    return counts


def fit_topics(texts: DataFrame, k: int, features: int, seed: int, rounds: int) -> np.ndarray:
    """The chance of each term (row) in each of ``k`` topics (column).

    ``texts`` has an array column ``terms`` of numbers below ``features``, none of them empty.
    """
    chances = np.random.default_rng(seed).random((features, k))
    for _ in range(rounds):
        counts = _term_counts(texts, chances)
        n_terms = np.count_nonzero(counts.any(axis=1))
        chances = (counts + TERM_PRIOR) / (counts.sum(axis=0) + TERM_PRIOR * n_terms)
    return chances


def mixtures(texts: DataFrame, chances: np.ndarray) -> DataFrame:
    """Each text's ``message_id`` and ``topic_mixture``; no text is empty."""
    sent = texts.sparkSession.sparkContext.broadcast(chances)

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = sent.value.shape[1]
        for batch in batches:
            for rows, terms, sizes in _pieces(batch):
                weights = _shares(terms, sizes, sent.value)[1] + TEXT_PRIOR / k + 1
                mixed = pa.array((weights / weights.sum(axis=0)).T.ravel())
                offsets = pa.array(np.arange(0, len(mixed) + 1, k, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([rows.column("message_id"), pa.ListArray.from_arrays(offsets, mixed)],
                                                 ["message_id", "topic_mixture"])

    return texts.select("message_id", "terms").mapInArrow(mix, "message_id string, topic_mixture array<double>")
