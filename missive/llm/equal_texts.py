"""Exact deduplication against an index of texts seen before.

The index is a minimal perfect hash over the distinct digests of the
historical texts.  Every digest has a slot of its own; the slot holds the full
digest and the locator (doc_id) of the text that stays.  New texts are looked
up by digest: equal bytes in the slot mean a repeat, anything else is a text
that the history lacks, and these are grouped among themselves.

The index is split by digest into shards of bounded size, one row each.  Only
distinct digests are shuffled, so a text with any number of copies is one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from missive.llm.words import filled, mix
from missive.llm.work import store

# Digests that a shard of the index holds, on average at most.
SHARD = 20_000
SPREAD = 4


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(text.lower()).digest() for text in filled(batch["_bytes"])]
        names = [name for name in batch.schema.names if name != "_bytes"]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(digests, pa.binary())],
                                         names=[*names, "digest"])


def add_digests(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns and the digest of each text, as in :func:`digest_texts`."""
    return (docs.withColumn("_bytes", F.col("text").cast("binary"))
            .mapInArrow(_digests, StructType([*docs.schema.fields, StructField("digest", BinaryType())])))


def digest_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 digest of each text in UTF-8, A-Z lower-cased; null counts as empty."""
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("_bytes"))
            .mapInArrow(_digests, "doc_id long, digest binary"))


def _level(words: np.ndarray, level: int, size: int) -> np.ndarray:
    out = np.full(len(words), level + 1, np.uint64)
    for part in words.T:
        out = mix(out ^ part)
    return (out % np.uint64(size)).astype(np.int64)


def _as_words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def build_hash(digests: list[bytes]) -> list[np.ndarray]:
    """A minimal perfect hash of distinct 32-byte digests, as one bit array a level.

    A digest belongs to the first level at which no other remaining digest
    falls on its bit; its slot is the number of set bits before that one.
    """
    rest, levels = _as_words(digests), []
    while len(rest):
        size = 2 * len(rest)
        at = _level(rest, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        rest = rest[~alone[at]]
    return levels


def find_slots(levels: list[np.ndarray], digests: list[bytes]) -> np.ndarray:
    """The slot of each digest; -1 or any slot for digests that the hash wasn't built on."""
    words = _as_words(digests)
    slots, rest, before = np.full(len(words), -1), np.arange(len(words)), 0
    for number, bits in enumerate(levels):
        at = _level(words[rest], number, len(bits))
        hit = bits[at]
        slots[rest[hit]] = before + np.cumsum(bits)[at[hit]] - 1
        before, rest = before + int(bits.sum()), rest[~hit]
    return slots


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    digests = rows["digest"].tolist()
    levels = build_hash(digests)
    order = np.argsort(find_slots(levels, digests))
    return pd.DataFrame({
        "shard": [rows["shard"].iloc[0]], "levels": [[np.packbits(b).tobytes() for b in levels]],
        "sizes": [[len(b) for b in levels]], "digests": [b"".join(digests[i] for i in order)],
        "winners": [rows["winner"].to_numpy()[order]], "copies": [rows["copies"].to_numpy()[order]]})


def _look_up(index: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """Merge the new texts of a shard into what its index holds."""
    if not len(index):
        return new[["digest", "winner", "copies"]]
    row = index.iloc[0]
    held, winners, copies = row["digests"], np.array(row["winners"]), np.array(row["copies"])
    digests = [held[i:i + 32] for i in range(0, len(held), 32)]
    if len(new):
        levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
                  for bits, size in zip(row["levels"], row["sizes"])]
        slots = find_slots(levels, new["digest"].tolist())
        known = np.array([s >= 0 and digests[s] == d for s, d in zip(slots, new["digest"])])
        at = slots[known]
        winners[at] = np.maximum(winners[at], new["winner"].to_numpy()[known])
        copies[at] += new["copies"].to_numpy()[known]
        new = new[~known]
    return pd.concat([pd.DataFrame({"digest": digests, "winner": winners, "copies": copies}),
                      new[["digest", "winner", "copies"]]])


def _distinct(digests: DataFrame, shards: int) -> DataFrame:
    # A row without doc_id stands behind all others.
    return (digests.groupBy("digest")
            .agg(F.max(F.coalesce("doc_id", F.lit(-2**63))).alias("winner"), F.count("*").alias("copies"))
            .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards))))


def build_index(digests: DataFrame, shards: int) -> DataFrame:
    """The index of digested texts, a row for each shard."""
    return _distinct(digests, shards).groupBy("shard").applyInPandas(
        _build_shard, "shard long, levels array<binary>, sizes array<long>, digests binary, "
                      "winners array<long>, copies array<long>")


def equal_texts(docs: DataFrame, seen: Column) -> DataFrame:
    """Find the texts of ``docs`` (doc_id, text) that are equal but for the case of A-Z.

    ``seen`` is a condition on doc_id that marks the history; its texts are
    indexed and the others are looked up.  Which rows are history doesn't
    change the result.  Returns one row per input row: doc_id, digest,
    keep_id (the largest doc_id of the equal texts) and group_size.  Null
    texts are equal to empty ones.  keep_id is null if no equal text has a
    doc_id.  Other columns are ignored.
    """
    digests = store(digest_texts(docs), "digests")
    spark = docs.sparkSession
    # Enough shards to bound their size and to occupy every partition evenly.
    shards = max(digests.count() // SHARD, SPREAD * int(spark.conf.get("spark.sql.shuffle.partitions")))
    old = F.coalesce(seen, F.lit(False))
    index = store(build_index(digests.where(old), shards), "text-index")
    new = _distinct(digests.where(~old), shards)
    classes = (index.groupBy("shard").cogroup(new.groupBy("shard"))
               .applyInPandas(_look_up, "digest binary, winner long, copies long"))
    repeated = store(classes.where("copies > 1"), "repeated-texts")
    return (digests.join(repeated, "digest", "left")
            .select("doc_id", "digest",
                    F.nullif(F.coalesce("winner", "doc_id"), F.lit(-2**63)).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size")))
