"""Hard negatives for contrastive training, from vectors in blocks with zone maps.

An anchor's positives are the vectors of its label that score highest with it.
A hard negative has another label and scores almost as high as a positive, but
no higher.  Both are the first vectors of a window of scores, so one search
finds them: first the windows of the positives, then those of the negatives.

Vectors are sorted along a Hilbert curve and written as blocks, each with the
least and greatest value of every dimension.  Interval arithmetic on these gives
bounds for the scores that a block can hold.  A window first reads the block with
the highest bound, and then only the blocks that may hold better scores than the
ones found there.  Vectors that fill their space evenly leave little to skip;
the closer similar vectors lie together, the fewer blocks are read.

Anchors are searched in groups of up to ANCHORS and vectors in blocks of up to
BLOCK rows, so a task holds one of each, whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missive.llm.work import store

STEPS = 256
POSITIVES = NEGATIVES = 5
# Per cent of a positive's score that its negatives reach at least.
LEAST_SHARE = 80

BLOCK, ANCHORS, ZONES = 1024, 1024, 1024
CURVE_BITS = 4
# Vectors with a component this large are left out: their scores would no longer be exact.
TOO_LARGE = 1 << 12
_ANY = 1 << 62


def hilbert_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """Each point's place on the Hilbert curve, as bytes that sort in its order.

    ``points`` holds a row of whole numbers below 2^bits for each point.  This is
    the transformation of Skilling, "Programming the Hilbert curve" (2004).
    """
    x = points.astype(np.uint32).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint32((1 << bit) - 1)
        for axis in x:
            high = (axis >> np.uint32(bit)) & np.uint32(1) == 1
            swap = np.where(high, 0, (x[0] ^ axis) & low).astype(np.uint32)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint32(bit)) & np.uint32(1) == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flip
    planes = [(x >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T.astype(bool), axis=1)]


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """Whole numbers stored as bytes, a row each, as floating-point numbers, which are exact up to 2^53."""
    return np.frombuffer(b"".join(vectors), np.int32).reshape(len(vectors), -1).astype(np.float64)


def _packed(width: int, most: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, width), np.int32)
            for row, values in zip(rows, batch["vector"].to_pylist()):
                row[:len(values)] = values
            points = (rows.astype(np.int64) + most) * ((1 << CURVE_BITS) - 1) // (2 * most)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([row.tobytes() for row in rows], pa.binary()),
                 pa.array(hilbert_keys(points, CURVE_BITS), pa.binary())],
                names=["vec_id", "label", "vector", "key"])
    return packed


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors in steps of 1/256, rounded down, with their places on the Hilbert curve.

    Rows without vec_id or label take no part, nor do vectors that are null, not
    finite in every component or too large.  Of rows with one vec_id, one counts.
    Shorter vectors are filled up with zeros.
    """
    values = F.transform("embedding", lambda x: F.floor(STEPS * x.cast("double")))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= TOO_LARGE))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), values.cast("array<int>").alias("vector"))).alias("row"))
            .select("vec_id", "row.*"))
    rows = store(rows, "vectors")
    width, most = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    return store(rows.mapInArrow(_packed(max(width or 0, 1), max(most or 0, 1)), "vec_id long, label long, vector binary, key binary"), "keyed-vectors")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into blocks, ordered by vec_id within, with the range of each dimension."""
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())),
                        ("vectors", pa.list_(pa.binary())), ("low", pa.binary()), ("high", pa.binary()), ("only_label", pa.int64())])
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            part = pa.Table.from_batches([batch.slice(begin, BLOCK)]).sort_by("vec_id").to_pydict()
            rows = _matrix(part["vector"]).astype(np.int32)
            yield pa.RecordBatch.from_pylist([{
                "block": part["vec_id"][0], "ids": part["vec_id"], "labels": part["label"], "vectors": part["vector"],
                "low": rows.min(axis=0).tobytes(), "high": rows.max(axis=0).tobytes(),
                "only_label": part["label"][0] if len(set(part["label"])) == 1 else None}], schema)


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """Write :func:`whole_vectors` as blocks along the Hilbert curve; many equal vectors make several blocks."""
    return store(vectors.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").mapInArrow(
        _blocks, "block long, ids array<long>, labels array<long>, vectors array<binary>, low binary, high binary, only_label long"),
        "vector-blocks")


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with vectors of each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _routes(same_label: bool):
    """For groups of anchors and zone maps: the blocks that each anchor may have to read, with their best score."""
    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, anchors, zones in zip(*(batch[c].to_pylist() for c in ("part", "anchors", "zones"))):
                own, zone = ({key: [row[key] for row in rows] for key in rows[0]} for rows in (anchors, zones))
                least, most = score_bounds(_matrix(own["vector"]), _matrix(zone["low"]), _matrix(zone["high"]))
                floor, ceiling = (np.array(own[side], np.float64)[:, :, None] for side in ("floor", "ceiling"))
                useful = ((most[:, None] >= floor) & (least[:, None] <= ceiling)).any(axis=1)
                label = np.array(own["label"])[:, None]
                only = np.array([np.nan if one is None else one for one in zone["only_label"]])
                useful &= (np.isnan(only) | (only == label)) if same_label else only != label
                useful &= np.array(zone["block"]) != np.array([-1 if one is None else one for one in own["seen"]])[:, None]
                who, where = np.nonzero(useful)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(who), part), pa.int64()), pa.array(np.array(own["vec_id"])[who], pa.int64()),
                     pa.array(np.array(zone["block"])[where], pa.int64()), pa.array(most[who, where], pa.float64())],
                    names=["part", "anchor_id", "block", "most"])
    return routes


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Where each row has its k highest scores; of equal ones, the first. Minus infinity counts as no score."""
    chosen = scores > -np.inf
    if scores.shape[1] > k:
        kth = np.partition(scores, -k, axis=1)[:, -k, None]
        above, equal = scores > kth, scores == kth
        chosen &= above | (equal & (equal.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))
    return chosen


def _search(same_label: bool, k: int):
    """Score the anchors that read a block with its vectors, and give the first k of each window."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                readers = set(row["readers"])
                anchors = [anchor for anchor in row["anchors"] if anchor["vec_id"] in readers]
                ids, anchor_ids = np.array(row["ids"]), np.array([anchor["vec_id"] for anchor in anchors])
                equal = np.array(row["labels"]) == np.array([anchor["label"] for anchor in anchors])[:, None]
                fits = (equal if same_label else ~equal) & (ids != anchor_ids[:, None])
                scores = _matrix([anchor["vector"] for anchor in anchors]) @ _matrix(row["vectors"]).T
                for window in range(len(anchors[0]["floor"])):
                    floor, ceiling = (np.array([anchor[side][window] for anchor in anchors])[:, None] for side in ("floor", "ceiling"))
                    i, j = np.nonzero(highest(np.where(fits & (scores >= floor) & (scores <= ceiling), scores, -np.inf), k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor_ids[i], pa.int64()), pa.array(np.full(len(i), window), pa.int32()), pa.array(ids[j], pa.int64()),
                         pa.array(scores[i, j].astype(np.int64)), pa.array(np.full(len(i), row["block"]), pa.int64())],
                        names=["anchor_id", "window", "vec_id", "score", "block"])
    return search


def _in_parts(rows: DataFrame, key: str, size: int, out: str) -> DataFrame:
    """Gather rows to parts of about ``size``, as arrays."""
    parts = -(-rows.count() // size) or 1
    return (rows.groupBy(F.pmod(F.xxhash64(key), F.lit(parts)).alias("part"))
            .agg(F.collect_list(F.struct(*rows.columns)).alias(out)))


def _read(windows: DataFrame, blocks: DataFrame, same_label: bool, k: int, best_only: bool) -> DataFrame:
    """The first k rows of each window in the blocks that may hold them, or in the most promising block alone."""
    anchors = store(_in_parts(windows, "vec_id", ANCHORS, "anchors"), "anchor-groups")
    zones = _in_parts(blocks.select("block", "low", "high", "only_label"), "block", ZONES, "zones").drop("part")
    # Every group of anchors meets the zone maps of all blocks, but only the rows of some.
    routes = anchors.crossJoin(zones).mapInArrow(_routes(same_label), "part long, anchor_id long, block long, most double")
    if best_only:
        routes = routes.groupBy("part", "anchor_id").agg(F.max_by("block", F.struct("most", "block")).alias("block"))
    readers = routes.groupBy("part", "block").agg(F.collect_list("anchor_id").alias("readers"))
    return store(readers.join(blocks.select("block", "ids", "labels", "vectors"), "block").join(anchors, "part").mapInArrow(
        _search(same_label, k), "anchor_id long, window int, vec_id long, score long, block long"), "found")


def first_in_windows(windows: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k rows of ``blocks`` with the highest scores within each window.

    ``windows`` has an anchor a row: vec_id, label, vector, and the arrays
    ``floor`` and ``ceiling`` with the bounds of its windows.  Rows count if they
    have the anchor's label (``same_label``), or if they have another.  Returns
    anchor_id, window, vec_id, score and rank; of equal scores the smaller vec_id
    comes first.
    """
    early = _read(windows.withColumn("seen", F.lit(None).cast("long")), blocks, same_label, k, best_only=True)
    # A window that is full by now takes only scores as good as its last one.
    lasts = (early.groupBy("anchor_id", "window").agg(F.when(F.count("*") >= k, F.min("score")).alias("last"), F.first("block").alias("block"))
             .groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.map_from_entries(F.collect_list(F.struct("window", "last"))).alias("lasts"), F.first("block").alias("seen")))
    floor = F.transform("floor", lambda least, i: F.coalesce(F.try_element_at("lasts", i), least))
    late = _read(windows.join(lasts, "vec_id", "left").select("vec_id", "label", "vector", floor.alias("floor"), "ceiling", "seen"),
                 blocks, same_label, k, best_only=False)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return early.unionByName(late).drop("block").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Mine ``vectors`` (vec_id, label, embedding) for the hard negatives of some anchors.

    ``is_anchor`` is a condition on vec_id.  An anchor's positives are the
    POSITIVES other vectors of its label with the highest inner products.  For
    each of them, the NEGATIVES best vectors of other labels are returned that
    reach LEAST_SHARE per cent of its score and don't exceed it: anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.  Scores
    are inner products of :func:`whole_vectors`, which also says what rows take
    no part.  An anchor without positives or negatives gives no row.
    """
    vectors = whole_vectors(vectors)
    blocks = vector_blocks(vectors)
    anchors = vectors.where(is_anchor).select("vec_id", "label", "vector")
    anything = lambda bound: F.array(F.lit(bound).cast("long"))
    positives = store(first_in_windows(anchors.select("*", anything(-_ANY).alias("floor"), anything(_ANY).alias("ceiling")),
                                       blocks, same_label=True, k=POSITIVES), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    windows = anchors.join(windows, "vec_id").select(
        "vec_id", "label", "vector", F.transform("found", lambda p: F.ceil(p["score"] * LEAST_SHARE / 100)).alias("floor"),
        F.transform("found", lambda p: p["score"]).alias("ceiling"))
    # Anchors with equally many positives have equally many windows; the others get some that nothing fits.
    pad = lambda name, value: F.concat(name, F.array_repeat(F.lit(value).cast("long"), POSITIVES - F.size(name))).alias(name)
    windows = windows.select("vec_id", "label", "vector", pad("floor", _ANY), pad("ceiling", -_ANY))
    negatives = first_in_windows(windows, blocks, same_label=False, k=NEGATIVES)
    return (negatives.select("anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(positives.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                  ["anchor_id", "place"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"))
