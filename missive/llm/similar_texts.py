"""Similarity join of texts on word shingles.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more.  Every text gives its set's size, a bitmap of hashed
shingles and 36 tile keys, each made of three minima of the hashed set.  Two
linked texts share no tile with a probability below 3e-9 (at similarity 0.75;
far less above).  Texts with equal sets go on as one.  Within the tiles,
:mod:`missive.llm.set_links` compares texts by size bands and bitmaps and
decides by their whole shingle sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.set_links import connect_sets, distinct_sets, sign_texts
from missive.llm.words import mix

SHINGLE = 5
# A link needs 100 * intersection >= 75 * union.
PERCENT = 75
BANDS, ROWS = 36, 3

_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BAND = mix(np.arange(1000, 1000 + BANDS, dtype=np.uint64))


def _tiles(shingles: np.ndarray) -> np.ndarray:
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.min([(high[i:i + 4096, None] * _FACTORS).min(axis=0)
                    for i in range(0, len(high), 4096)], axis=0)
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    return mix(mix(mix(rows[:, 0] ^ _BAND) ^ rows[:, 1]) ^ rows[:, 2]).view(np.int64)


def similar_texts(docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) by links of similarity 0.75.

    Returns one row per input row: doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to, its own included.  Texts without
    words (null, empty or white space) have no shingles and link with
    nothing.  Equal texts always share a component.  A row without doc_id
    gets its equals' component and never names one.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    signed = sign_texts(docs, SHINGLE, _tiles, "tiles")
    distinct = distinct_sets(signed)
    return connect_sets(docs, SHINGLE, PERCENT, signed, distinct, distinct.select("node", "doc_id", F.explode("tiles").alias("tile")))
