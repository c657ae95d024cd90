"""Language identification with a small convolutional network over bytes.

The network embeds nothing and looks at raw UTF-8 bytes: filters of two,
three and four bytes slide over a window, the largest response of each filter
goes into a softmax over the languages.  Numpy trains it on a bounded sample
of labelled texts.  A filter's response is a sum of one weight per byte and
place, so that prediction adds two table rows, each looked up by a byte pair.

A text is cut into windows of fixed length, all of which count: its
probabilities are the windows' means, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from missive.llm.words import filled, in_chunks

WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
WINDOW = 256
# Labelled texts that the network learns from, at most, and the length of the piece taken from each.
SAMPLE, PIECE = 6000, 240
STEPS, BATCH, RATE = 500, 96, 0.01
UNDETERMINED = "und"

# Letters count alike in either case; white space, digits and ASCII signs fall together.
_CODES = np.arange(256)
_CODES[65:91] += 32
_CODES[[*range(1, 65), *range(91, 97), *range(123, 128)]] = 32
_CODES = _CODES.astype(np.uint8)


class Network(NamedTuple):
    languages: list[str]
    filters: np.ndarray  # (4 places, 256 bytes, filters); narrow filters are 0 at their last places
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte windows of whole texts, zero-padded, the text of each and its number of bytes."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    data = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    codes = _CODES[np.frombuffer(data, np.uint8)].reshape(-1, WINDOW)
    size = np.full(len(codes), WINDOW)
    full = np.cumsum(counts)
    some = counts > 0
    size[full[some] - 1] = [(len(t) - 1) % WINDOW + 1 for t in texts if t]
    return codes, np.repeat(np.arange(len(texts)), counts), size


def train(texts: list[bytes], labels: list[str], seed: int = 7) -> Network:
    """Fit a network by Adam on the cross-entropy of random pieces of the texts."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    width = np.repeat(WIDTHS, FILTERS)
    mask = (np.arange(4)[:, None] < width)[:, None, :]
    weights = [rng.normal(0, 0.1, (4, 256, len(width))) * mask, np.zeros(len(width)),
               rng.normal(0, 0.1, (len(width), len(languages))), np.zeros(len(languages))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    padded = np.zeros((len(texts), PIECE + 3), np.uint8)
    for i, text in enumerate(texts):
        padded[i, :min(len(text), PIECE)] = np.frombuffer(text[:PIECE], np.uint8)
    padded = _CODES[padded]
    for step in range(1, STEPS + 1):
        pick = rng.integers(len(texts), size=BATCH)
        codes = padded[pick].copy()
        # Some pieces are cut short, so that short texts are learnt as well.
        short = rng.random(BATCH) < 0.5
        codes[short[:, None] & (np.arange(PIECE + 3) >= rng.integers(8, PIECE, BATCH)[:, None])] = 0
        filters, bias, out, out_bias = weights
        response = sum(filters[k][codes[:, k:PIECE + k]] for k in range(4)) + bias
        best = response.argmax(axis=1)
        pooled = np.take_along_axis(response, best[:, None], 1)[:, 0]
        active = np.maximum(pooled, 0)
        error = _softmax(active @ out + out_bias)
        error[np.arange(BATCH), target[pick]] -= 1
        error /= BATCH
        back = (error @ out.T) * (pooled > 0)
        slope = np.zeros_like(filters)
        for k in range(4):
            seen = codes[np.arange(BATCH)[:, None], best + k]
            np.add.at(slope[k], (seen, np.arange(len(width))[None, :]), back)
        slopes = [slope * mask, back.sum(0), active.T @ error + 1e-4 * out, error.sum(0)]
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for i, (w, g, (m, v)) in enumerate(zip(weights, slopes, moments)):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            weights[i] = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages, *(w.astype(np.float32) for w in weights))


def classifier(network: Network) -> Callable[[list[bytes]], np.ndarray]:
    """A function that gives each text's probabilities, a row of zeros for empty texts."""
    low, high = ((network.filters[k][:, None] + network.filters[k + 1][None]).reshape(65536, -1) for k in (0, 2))

    def pooled(codes: np.ndarray) -> np.ndarray:
        padded = np.pad(codes, ((0, 0), (0, 3))).astype(np.int32)
        pairs = padded[:, :-1] << 8 | padded[:, 1:]
        return (low[pairs[:, :WINDOW]] + high[pairs[:, 2:]]).max(axis=1)

    def classify(texts: list[bytes]) -> np.ndarray:
        total = np.zeros((len(texts), len(network.languages)))
        for part in in_chunks(texts):
            codes, text, size = cut_windows(texts[part])
            for i in range(0, len(codes), 32):
                active = np.maximum(pooled(codes[i:i + 32]) + network.bias, 0)
                share = _softmax(active @ network.out + network.out_bias) * size[i:i + 32, None]
                np.add.at(total, text[i:i + 32] + part.start, share)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)

    return classify


def fit_languages(docs: DataFrame) -> Network | None:
    """Train on labelled texts (doc_id, text, lang), SAMPLE at most; None if there are none.

    Rows are taken by a hash of doc_id, with a chance that gives each language
    about the same number or, if it has fewer, all.  Of a long text one piece
    from a random place is used.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    count = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col("lang")]
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    place = 1 + F.pmod(F.hash("text"), F.greatest(F.length("text") - PIECE, F.lit(0)) + 1)
    rows = (labelled.select("lang", F.substring("text", place, F.lit(PIECE)).alias("piece"), (chance * count).alias("rank"))
            .where(F.col("rank") <= SAMPLE / len(sizes)).orderBy("rank", "piece", "lang").limit(SAMPLE).collect())
    return train([row["piece"].encode() for row in rows], [row["lang"] for row in rows])


def predict_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """Add lang_pred and score (the probability, 0 to 1) to every row of ``docs``.

    The whole text counts and no other column does.  A text without letters,
    a null text, and any text if there is no network are ``und`` with score 0.
    """
    fields = docs.drop("lang_pred", "score").schema.fields
    names = [field.name for field in fields]
    schema = StructType([*fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = network and classifier(network)
        for batch in batches:
            known = batch["_letters"].to_numpy(zero_copy_only=False).astype(bool)
            texts = [text if ok else b"" for text, ok in zip(filled(batch["_bytes"]), known)]
            share = classify(texts) if network else np.zeros((len(texts), 1))
            best = share.argmax(axis=1)
            language = [network.languages[i] if ok and network else UNDETERMINED for i, ok in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in names), pa.array(language, pa.string()),
                 pa.array(np.minimum(share.max(axis=1), 1.0))], names=[*names, "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select(*names, F.col("text").cast("binary").alias("_bytes"), letters.alias("_letters"))
            .mapInArrow(predict, schema))
