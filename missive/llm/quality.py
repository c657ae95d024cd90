"""Document quality by fixed rules and gradient-boosted trees.

Counts over each whole text give a handful of shares, on which boosted trees
of fixed depth predict the quality that people gave to a sample.  More symbols,
capitals or repetition can only lower the prediction (monotonic constraints).
The trees are flat numpy arrays, so that a batch of documents descends all of
them together, a level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.words import SPACE, filled, in_chunks, read_words, windows
from missive.llm.work import store

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
LEAST_WORDS, MOST_REPEATED = 50, 50  # words, and per cent of them
# The share that each feature is made of, and whether the prediction may only fall with it.
FEATURES = (("word_chars", "n_words", False), ("n_symbols", "n_words", True), ("n_capitals", "word_chars", True),
            ("n_dup_lines", "n_lines", True), ("n_repeat_words", "n_words", True))
SAMPLE = 20_000  # labelled documents that the trees learn from, about
TREES, DEPTH, BINS, RATE, LEAF = 60, 3, 64, 0.2, 5.0

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), range(65, 91))


def count_text(texts: list[bytes]) -> np.ndarray:
    """COUNTS of each UTF-8 text, a row each.

    Words are runs without ASCII white space.  A repeated word lies in a
    window of three words that the text has twice or more.  Lines count if
    they have a word; a duplicate equals an earlier line.
    """
    words = read_words(texts)
    codes = np.frombuffer(words.data, np.uint8)
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    upto = lambda marks, at: np.diff(np.concatenate([[0], np.cumsum(marks)])[at])
    hashes, begins = windows(words, 3)
    order = np.lexsort((hashes, words.text[begins]))
    same = (np.diff(hashes[order]) == 0) & (np.diff(words.text[begins][order]) == 0)
    twice = begins[order][np.append(same, False) | np.insert(same, 0, False)] if len(order) else begins
    repeated = np.zeros(len(words.hash), bool)
    for k in range(3):
        repeated[twice + k] = True
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    n_lines = np.array([len(x) for x in lines])
    return np.stack([words.counts, upto(~SPACE[codes] & ((codes & 0xC0) != 0x80), ends), upto(_SYMBOL[codes], ends),
                     n_lines - [len(set(x)) for x in lines], upto(repeated, words.first), n_lines,
                     upto(_CAPITAL[codes], ends)], axis=1).astype(np.int64)


def document_counts(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every row of ``docs`` (doc_id, text); a null text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = filled(batch["text"])
            rows = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(count_text(texts[part]) for part in in_chunks(texts))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, rows.T)], names=["doc_id", *COUNTS])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, ", ".join(f"{name} long" for name in ("doc_id", *COUNTS))))


class Forest(NamedTuple):
    """Complete binary trees: node n has the children 2n + 1 and 2n + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    value: np.ndarray  # (trees, leaves)
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        trees, rows = np.arange(len(self.feature))[None, :], np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        total = self.start + self.value[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def _best_split(bins, slope, curve, falling, low, high):
    """The feature, bin and gain of the best split of a node, within its bounds."""
    best = (0, BINS, 0.0)
    limit = lambda g, h: np.clip(-g / (h + 1), low, high)
    score = lambda g, h, v: -(g * v + 0.5 * (h + 1) * v * v)
    whole = score(slope.sum(), curve.sum(), limit(slope.sum(), curve.sum()))
    for f in range(bins.shape[1]):
        g, h = (np.cumsum(np.bincount(bins[:, f], w, BINS)) for w in (slope, curve))
        n = np.cumsum(np.bincount(bins[:, f], minlength=BINS))
        left, right = limit(g, h), limit(g[-1] - g, h[-1] - h)
        gain = score(g, h, left) + score(g[-1] - g, h[-1] - h, right) - whole
        gain[(n < LEAF) | (n[-1] - n < LEAF) | (falling[f] & (right > left))] = 0
        at = int(gain.argmax())
        if gain[at] > best[2] + 1e-9:
            best = (f, at, gain[at])
    return best


def train(x: np.ndarray, good: np.ndarray, falling: list[bool]) -> Forest:
    """Boost trees on the logistic loss; the prediction never rises with a ``falling`` feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    inner = 2**DEPTH - 1
    feature, threshold = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, inner + 1))
    share = np.clip(good.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(x), start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - good, chance * (1 - chance)
        nodes = {0: (np.arange(len(x)), -4.0, 4.0)}
        for n in range(inner):
            rows, low, high = nodes.pop(n)
            f, at, gain = _best_split(bins[rows], slope[rows], curve[rows], falling, low, high)
            left, right = (low, high), (low, high)
            goes = np.zeros(len(rows), bool)
            if gain:
                feature[tree, n], threshold[tree, n] = f, edges[f][at]
                goes = bins[rows, f] > at
                if falling[f]:  # what lies on either side later must not cross the middle
                    sides = [np.clip(-slope[r].sum() / (curve[r].sum() + 1), low, high) for r in (rows[~goes], rows[goes])]
                    left, right = (sum(sides) / 2, high), (low, sum(sides) / 2)
            nodes[2 * n + 1], nodes[2 * n + 2] = (rows[~goes], *left), (rows[goes], *right)
        for n, (rows, low, high) in nodes.items():
            value[tree, n - inner] = RATE * np.clip(-slope[rows].sum() / (curve[rows].sum() + 1), low, high)
            total[rows] += value[tree, n - inner]
    return Forest(feature, threshold, value, start)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([counts[part] / np.maximum(counts[whole], 1) for part, whole, _ in FEATURES], axis=1)


def judge_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, quality 0 or 1).

    Returns doc_id, COUNTS, base_failed (fewer than 50 words, or more than half
    of them repeated), score (the predicted probability of good quality) and
    kept (base rules passed and score at ``least`` or more).  Without labels of
    both kinds every score is 1 and the rules decide alone.
    """
    counts = store(document_counts(docs), "document-counts")
    labels = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    rows = (counts.join(labels.where(chance <= SAMPLE / max(1, labels.count())), "doc_id")
            .select(*COUNTS, "quality").toPandas())
    forest = None
    if rows["quality"].nunique() > 1:
        known = features({name: rows[name].to_numpy() for name in COUNTS})
        forest = train(known, rows["quality"].to_numpy().astype(float), [falling for *_, falling in FEATURES])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features({name: batch[name].to_numpy() for name in COUNTS})
            yield batch.append_column("score", pa.array(forest.predict(x) if forest else np.ones(len(x))))

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (counts.mapInArrow(score, ", ".join(f"{name} long" for name in counts.columns) + ", score double")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least)))
