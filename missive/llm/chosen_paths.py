"""Near copies by a set similarity join over chosen paths.

A tree deals texts to nodes again and again.  At each node, two of a text's
minwise tokens (minima of its shingle set under random orders) are selected by
the node's number, and the text goes on to a child node for each.  Two texts
share a child with the probability of their similarity, so similar texts keep
meeting, while others part after a few levels (Christiani and Pagh, "Set
similarity search beyond MinHash", 2017).

At similarity 0.85 a pair gets through all LEVELS of a tree with a probability
of 0.97, and through one of the TREES with more than 0.9999.  Nodes are then
small, and their texts are compared exhaustively by their whole shingle sets.
Nodes that are still large branch on, once near copies are connected: copies
would stay together on any path.  What is large after MOST_LEVELS is compared in
blocks, so that no pair is left out.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.set_links import BLOCK, connect_sets, distinct_sets, open_tiles, sign_texts
from missive.llm.words import mix
from missive.llm.work import store

SHINGLE = 3
# A link needs 100 * intersection >= 85 * union.
PERCENT = 85
TREES, LEVELS, MOST_LEVELS = 3, 3, 12
TOKENS = 64

_FACTORS = (mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([(high[i:i + 4096, None] * _FACTORS).min(axis=0) for i in range(0, len(high), 4096)], axis=0).astype(np.int64)


def _children(nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The two child nodes of each text at each of its nodes; a row for each text."""
    first = nodes % np.uint64(TOKENS)
    second = (first + np.uint64(1) + (nodes >> np.uint64(32)) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
    chosen = np.concatenate([first, second], axis=1)
    token = np.take_along_axis(tokens, chosen.astype(np.int64), axis=1).astype(np.uint64)
    return mix(mix(np.tile(nodes, 2) + chosen) ^ token)


def _branch(levels: int):
    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.array(batch["tokens"].to_pylist())
            nodes = np.array(batch["tiles"].to_pylist(), np.int64).view(np.uint64)
            for _ in range(levels):
                nodes = _children(nodes, tokens)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["doc_id"], pa.array(list(nodes.view(np.int64)), pa.list_(pa.int64()))],
                names=["node", "doc_id", "tiles"])
    return branch


def _go_on(rows: DataFrame, levels: int) -> DataFrame:
    """The nodes that texts come to after some more levels, as rows (node, doc_id, tile)."""
    return (rows.select("node", "doc_id", "tokens", "tiles").mapInArrow(_branch(levels), "node long, doc_id long, tiles array<long>")
            .select("node", "doc_id", F.explode(F.array_distinct("tiles")).alias("tile")))


def _split_large(distinct: DataFrame):
    """A function that lets large nodes branch on until few texts in them aren't connected."""
    def narrow(members: DataFrame) -> DataFrame:
        small = []
        for level in range(LEVELS, MOST_LEVELS + 1):
            members, sizes = open_tiles(members)
            members = members.drop("linked")
            pairs = F.col("n_rest") * (F.col("n_rest") + F.col("n_linked"))
            large = sizes.where(pairs > BLOCK * BLOCK)
            if level == MOST_LEVELS or large.isEmpty():
                small.append(members.join(sizes, "tile", "left_semi"))
                break
            small.append(members.join(sizes.where(pairs <= BLOCK * BLOCK), "tile", "left_semi"))
            at = members.join(large, "tile", "left_semi")
            children = (_go_on(at.select("node", F.array("tile").alias("tiles")).join(distinct.select("node", "doc_id", "tokens"), "node"), 1)
                        .distinct().join(at.select("node", "group").distinct(), "node"))
            hubs = (children.groupBy("tile").agg(F.min(F.struct("doc_id", "node", "group")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("tile", F.col("first.node").alias("hub"), F.col("first.group").alias("hub_group")))
            members = store(children.drop("doc_id").join(hubs, "tile"), "child-nodes")
        return functools.reduce(DataFrame.unionByName, small)
    return narrow


def near_copies(docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) by links of similarity 0.85 on three-word shingles.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to, its own included) and ``kept``, true
    where that is the row's own.  Texts without words (null, empty or white
    space) have no shingles and link with nothing.  Equal texts always share a
    component.  A row without doc_id gets its equals' component, never names
    one and isn't kept.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    signed = sign_texts(docs, SHINGLE, _minwise_tokens, "tokens")
    distinct = distinct_sets(signed)
    roots = F.array(*[F.lit(tree) for tree in range(1, TREES + 1)]).cast("array<long>")
    tiles = _go_on(distinct.select("node", "doc_id", "tokens", roots.alias("tiles")), LEVELS)
    return (connect_sets(docs, SHINGLE, PERCENT, signed, distinct, tiles, _split_large(distinct))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
