"""Connecting texts whose shingle sets are similar, among candidates that share a group.

A similarity join first deals texts into many small, overlapping groups, in some
of which linked texts are bound to meet.  This module does the rest, without
ever listing all pairs of a group:

1. Every text is compared with its group's first text.  In a group of near
   copies that links almost all of them in linear work.
2. Texts that aren't connected to their group's first text by now are compared
   with all others of the group, ordered by size: only pairs that aren't
   connected and whose sizes allow a link are looked at, and the bit counts of
   their bitmaps bound the overlap from above.  Large groups are dealt out as
   blocks.  This is done twice.  At first only the likeliest partner of each text
   goes on, which connects most of them; then every pair that is left.
3. What passes the bound is decided by intersecting the sorted shingle arrays.

Later rounds see only components that are still apart, not the links known before.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.words import in_chunks, mix, powers, read_words, text_chunks, windows
from missive.llm.work import store
from missive.operators.graph import connected_components
from missive.operators.hot_keys import with_group_value

BITS = 1024
BLOCK = 2048


def shingle_sets(texts: list[bytes], shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``shingle`` words.

    A text of fewer words has one shingle, all its words; a text without words
    has none.  A-Z count as a-z.
    """
    for part in in_chunks(texts):
        words = read_words(texts[part], fold_case=True)
        hashes, begins = windows(words, shingle)
        bounds = np.searchsorted(begins, words.first)
        for i, n in enumerate(words.counts):
            if n >= shingle:
                yield np.unique(hashes[bounds[i]:bounds[i + 1]])
            elif n:
                own = words.hash[words.first[i]:words.first[i + 1]]
                yield mix((own * powers(n + 1)[1:]).sum(keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)


def _set_key(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def sign_texts(docs: DataFrame, shingle: int, sketch: Callable[[np.ndarray], np.ndarray], name: str) -> DataFrame:
    """The size, key and bitmap of each text's shingle set, and a sketch of it as an array of longs.

    ``docs`` has doc_id and the text as bytes.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            sizes, keys, bitmaps, sketches = [], [], [], []
            for shingles in shingle_sets(texts, shingle):
                bits = np.zeros(BITS, bool)
                bits[shingles % np.uint64(BITS)] = True
                sizes.append(len(shingles))
                keys.append(_set_key(shingles))
                bitmaps.append(np.packbits(bits).tobytes() if len(shingles) else None)
                sketches.append(sketch(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bitmaps, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bitmap", name])

    return store(docs.mapInArrow(signed, f"doc_id long, n_shingles long, set_key binary, bitmap binary, {name} array<long>"), "signatures")


def distinct_sets(signed: DataFrame) -> DataFrame:
    """One row per distinct set, with a number of its own (``node``), its smallest doc_id and its copies."""
    columns = [name for name in signed.columns if name != "set_key"]
    return store(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
                 .agg(F.min(F.struct(*columns)).alias("first"), F.count("*").alias("copies"))
                 .select(F.monotonically_increasing_id().alias("node"), "set_key", "copies", "first.*"), "distinct-sets")


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_chunks(batches):
        sets = list(shingle_sets(texts, shingle))
        yield pa.RecordBatch.from_arrays([pa.array(map(_set_key, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                         names=["set_key", "shingles"])


def _enough(overlap, size, other, percent: int):
    """Whether an overlap of two sets of these sizes makes a link: 100 * intersection >= percent * union."""
    return (100 + percent) * overlap >= percent * (size + other)


def _bitmaps(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITS // 64)


def _overlap_bound(size, bits, other_size, other_bits):
    """At most so many shingles are in both sets.

    Every bit that only one bitmap has set stands for at least one shingle
    that only this set has.
    """
    own = np.bitwise_count(bits & ~other_bits).sum(axis=-1, dtype=np.int64)
    other = np.bitwise_count(other_bits & ~bits).sum(axis=-1, dtype=np.int64)
    return np.minimum(size - own, other_size - other)


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            size, other = (batch[c].to_numpy() for c in ("n_a", "n_b"))
            bound = _overlap_bound(size, _bitmaps(batch["bits_a"]), other, _bitmaps(batch["bits_b"]))
            yield batch.select(["a", "b"]).filter(pa.array(_enough(bound, size, other, percent)))


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, two in zip(batch["set_a"], batch["set_b"]):
            x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, two))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(bool(_enough(both, len(x), len(y), percent)))
        yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))


def _tile_pairs(node, size, group, linked, bits, percent) -> np.ndarray:
    """Pairs of a tile, ordered by size, that are in different components and may be similar.

    A column for each pair: nodes, components, and the bound as a share of both sizes.
    """
    least = np.searchsorted(size, -(-size * percent // 100))
    most = np.searchsorted(size, size * 100 // percent, side="right")
    found = [np.zeros((5, 0), np.int64)]
    for i in np.flatnonzero(~linked):
        band = slice(least[i], most[i])
        others = np.flatnonzero((group[band] != group[i]) & (linked[band] | (node[band] > node[i]))) + band.start
        bound = _overlap_bound(size[i], bits[i], size[others], bits[others])
        near = _enough(bound, size[i], size[others], percent)
        others, share = others[near], bound[near] * 1_000_000 // (size[i] + size[others[near]])
        found.append(np.stack([np.full(len(others), node[i]), node[others], np.full(len(others), group[i]), group[others], share]))
    return np.concatenate(found, axis=1)


def _likeliest(pairs: np.ndarray) -> np.ndarray:
    """Of the pairs of each text, the one with the greatest bound."""
    pairs = pairs[:, np.argsort(-pairs[4], kind="stable")]
    _, first = np.unique(pairs[:2].T.ravel(), return_index=True)
    return pairs[:, np.unique(first // 2)]


def _compare_tiles(batches: Iterator[pa.RecordBatch], all_pairs: bool, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each tile; the rows come sorted by tile and size."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        tile = np.stack([rows[c].to_numpy() for c in ("tile", "g", "r")])
        columns = [rows[c].to_numpy() for c in ("node", "n_shingles", "group", "linked")]
        columns.append(_bitmaps(rows["bitmap"]))
        cuts = np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0)) + 1
        found = [np.zeros((5, 0), np.int64)]
        for begin, end in zip([0, *cuts], [*cuts, rows.num_rows]):
            own = _tile_pairs(*(column[begin:end] for column in columns), percent)
            if own.size:
                found.append(own if all_pairs else _likeliest(own))
        pairs = np.concatenate(found, axis=1)[:4]
        turned = pairs[0] > pairs[1]
        pairs[:, turned] = pairs[[1, 0, 3, 2]][:, turned]
        return pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(pairs, axis=1))), names=["a", "b", "u", "v"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        tile = np.stack([held[c].to_numpy() for c in ("tile", "g", "r")])
        whole = np.flatnonzero((tile != tile[:, -1:]).any(axis=0))
        if len(whole):  # the last tile may go on in the next batch
            yield compared(held.slice(0, whole[-1] + 1))
            held = held.slice(whole[-1] + 1)
    if held:
        yield compared(held)


def _dealt(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal large tiles into blocks: connected texts into blocks g, the others into blocks r.

    Every r meets every g and every other r.
    """
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    sizes = sizes.select("tile", blocks("n_linked").alias("gs"), blocks("n_rest").alias("rs"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("linked"), F.col("gs")).otherwise(F.col("rs"))).cast("int")
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cell = lambda g, r: F.struct(g.cast("int").alias("g"), r.cast("int").alias("r"))
    cells = F.when(F.col("linked"), F.transform(upto("rs"), lambda r: cell(F.col("own"), r))).otherwise(
        F.concat(F.transform(upto("gs"), lambda g: cell(g, F.col("own"))),
                 F.transform(F.filter(upto("rs"), lambda r: r != F.col("own")),
                             lambda r: cell(-1 - F.least(r, F.col("own")), F.greatest(r, F.col("own"))))))
    return (members.join(sizes, "tile").withColumn("own", own)
            .select("tile", "node", "group", "linked", F.inline(cells)))


def _decided(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The components u and v of those pairs a and b whose shingle sets are similar enough."""
    return store(pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
                 .mapInArrow(functools.partial(_linked, percent=percent), "u long, v long"), "links")


def _components(links: DataFrame) -> DataFrame:
    return store(connected_components(links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()), "connected")


def moved(rows: DataFrame, column: str, step: DataFrame) -> DataFrame:
    """``rows`` with the component in ``column`` replaced by the one that it is part of by now."""
    return (rows.join(step.toDF(column, "_to"), column, "left")
            .withColumn(column, F.coalesce("_to", column)).drop("_to"))


def with_first(tiles: DataFrame) -> DataFrame:
    """The members of all tiles that have several, with the text of the smallest doc_id as ``hub``.

    Copies tend to come after what they copy, so that text is like most of the others.
    """
    hubs = store(tiles.groupBy("tile").agg(F.min_by("node", "doc_id").alias("hub"), F.count("*").alias("n"))
                 .where("n > 1").select("tile", "hub"), "tiles")
    return tiles.drop("doc_id").join(hubs, "tile")


def open_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of the tiles in which some text isn't connected to the first one, and the tiles' sizes."""
    members = store(members.withColumn("linked", F.col("group") == F.col("hub_group")), "tile-members")
    sizes = members.groupBy("tile").agg(F.count_if("linked").alias("n_linked"), F.count_if(~F.col("linked")).alias("n_rest"))
    return members, store(sizes.where("n_rest > 0"), "tile-sizes")


def connect_sets(docs: DataFrame, shingle: int, percent: int, signed: DataFrame, distinct: DataFrame, tiles: DataFrame,
                 narrow: Callable[[DataFrame], DataFrame] = lambda members: members) -> DataFrame:
    """Find the components of texts by links between those that share a tile.

    ``tiles`` (tile, node, doc_id) says which distinct sets meet.  ``narrow`` may split
    tiles further once near copies are connected.  Returns one row per row of
    ``signed``: doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to.
    """
    members = store(with_first(tiles), "members")
    traits = distinct.select("node", "n_shingles", "bitmap")
    stars = members.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    stars = store(stars.join(traits.toDF("b", "n_b", "bits_b"), "b").join(traits.toDF("a", "n_a", "bits_a"), "a")
                  .mapInArrow(functools.partial(_possible, percent=percent), "a long, b long"), "star-pairs")
    wanted = distinct.join(members.select("node").distinct(), "node", "left_semi")
    # Sets are looked up by their content, so rows that share a doc_id may differ.
    sets = store(docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("text")
                 .mapInArrow(functools.partial(_sets, shingle=shingle), "set_key binary, shingles binary")
                 .join(wanted.select("set_key", "node"), "set_key").dropDuplicates(["node"]).select("node", "shingles"), "sets")

    steps = [_components(_decided(stars.select("a", "b", F.col("a").alias("u"), F.col("b").alias("v")), sets, percent))]
    members = members.withColumn("group", F.col("node")).withColumn("hub_group", F.col("hub"))
    for all_pairs in (False, True):
        members = moved(moved(members, "group", steps[-1]), "hub_group", steps[-1])
        if not all_pairs:
            members = narrow(members)
        members, sizes = open_tiles(members)
        compare = functools.partial(_compare_tiles, all_pairs=all_pairs, percent=percent)
        pairs = (_dealt(members, sizes).join(traits, "node").repartition("tile", "g", "r")
                 .sortWithinPartitions("tile", "g", "r", "n_shingles").mapInArrow(compare, "a long, b long, u long, v long"))
        steps.append(_components(_decided(store(pairs.distinct(), "tile-pairs"), sets, percent)))
        members = members.join(sizes, "tile", "left_semi").drop("linked")

    named = distinct.select("set_key", "doc_id", F.col("node").alias("group"))
    for step in steps:
        named = moved(named, "group", step)
    named = store(with_group_value(named, "group", "set_key", F.min("doc_id"), F.min, "component_id").select("set_key", "component_id"), "components")
    return (signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
