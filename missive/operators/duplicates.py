"""Repeated ids, repeated texts and near-duplicate groups of mails."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.mail import address_of, own_text
from missive.operators.hot_keys import with_group_value
from missive.session import written
from missive.sources.tables import MAIL_COLUMNS


def row_fingerprint(columns: tuple[str, ...] = MAIL_COLUMNS) -> F.Column:
    """SHA-256 of a null-aware encoding of the given columns.

    Two rows get the same fingerprint exactly when all their columns are
    equal (nulls equal to nulls), barring a SHA-256 collision.  It lets
    jobs compare whole records while shuffling 32 bytes instead of bodies.
    """
    encoded = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]),
                        {"ignoreNullFields": "false"})
    return F.sha2(encoded, 256)


def duplicate_message_ids(mails: DataFrame) -> DataFrame:
    """Message ids on two or more rows, with how many distinct versions."""
    versions = (mails.select("message_id", "archived_at", row_fingerprint().alias("fp"))
                .groupBy("message_id", "fp")
                .agg(F.count("*").alias("n"), F.min("archived_at").alias("lo"),
                     F.max("archived_at").alias("hi")))
    return (versions.groupBy("message_id")
            .agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_versions"),
                 F.min("lo").alias("first_archived_at"), F.max("hi").alias("last_archived_at"))
            .where(F.col("n_rows") >= 2))


def exact_duplicate_bodies(mails: DataFrame) -> DataFrame:
    """Own texts shared by two or more distinct message ids.

    Texts are grouped by their SHA-256, so counting shuffles 64-character
    keys instead of whole texts; the texts themselves are fetched only for
    the keys that qualify (a join adaptive execution broadcasts when the set
    of duplicated keys is small).  Within a key the texts are compared
    exactly, so a hash collision could never merge two different texts.
    """
    rows = (mails.where(F.col("body").isNotNull())
            .select("message_id", own_text("body").alias("own_text"),
                    address_of("sender").alias("address"))
            .where(F.col("own_text") != "")
            .withColumn("key", F.sha2("own_text", 256)))
    shared = (rows.groupBy("key")
              .agg(F.count_distinct("message_id").alias("n"))
              .where(F.col("n") >= 2).select("key"))
    # Written, as a join splits the rows of a very common text only if both sides come straight from a shuffle.
    candidates = rows.join(written(shared, "shared-texts"), "key", "left_semi")
    return (candidates.groupBy("key", "own_text")
            .agg(F.count_distinct("message_id").alias("n_messages"),
                 F.count_distinct("address").alias("n_senders"))
            .where(F.col("n_messages") >= 2)
            .select("own_text", "n_messages", "n_senders"))


def _xxhash64(salts: list[int]):
    """A function giving, for 64-bit values, the hash ``F.xxhash64(seed, value)`` of each seed, whose own hashes are ``salts``."""
    p1, p2, p3, p4, p5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    starts = np.array(salts, np.int64).view(np.uint64) + p5 + np.uint64(8)
    turn = lambda x, n: (x << np.uint64(n)) | (x >> np.uint64(64 - n))

    def hashes(values: np.ndarray) -> Iterator[np.ndarray]:
        mixed = turn(values.view(np.uint64) * p2, 31) * p1
        for start in starts:
            x = turn(mixed ^ start, 27)
            x *= p1
            x += p4
            x ^= x >> np.uint64(33)
            x *= p2
            x ^= x >> np.uint64(29)
            x *= p3
            x ^= x >> np.uint64(32)
            yield x.view(np.int64)
    return hashes


def min_hashes(sets: DataFrame, n: int) -> DataFrame:
    """MinHash signatures of (message_id, g), g being a non-empty array of 64-bit values: message_id and sig.

    Value i of ``sig`` is the smallest ``F.xxhash64(i, value)`` of the set.
    """
    salts = [r[0] for r in sets.sparkSession.range(n).select("id", F.xxhash64(F.col("id").cast("int")).alias("salt")).orderBy("id").select("salt").collect()]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _xxhash64(salts)
        for batch in batches:
            # Few rows at a time, so that their values stay in the processor's cache.
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                lists = part.column("g")
                begins = lists.offsets.to_numpy()
                values = lists.flatten().to_numpy(zero_copy_only=False)
                least = np.stack([np.minimum.reduceat(x, begins[:-1] - begins[0]) for x in hashes(values)], axis=1)
                sig = pa.ListArray.from_arrays(pa.array(np.arange(0, least.size + 1, n, dtype=np.int32)), pa.array(least.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("message_id"), sig], ["message_id", "sig"])

    return sets.mapInArrow(sign, "message_id string, sig array<long>")


def near_duplicate_groups(mails: DataFrame, bands: int = 20, rows: int = 5,
                          shingle: int = 3, similarity: float = 0.75) -> DataFrame:
    """Groups of mails whose own texts are nearly identical.

    Each distinct message id (latest version) gets a MinHash signature of its
    word ``shingle``-grams: ``bands * rows`` seeded 64-bit hashes, each the
    minimum over the shingles (:func:`min_hashes`).
    Every band of ``rows`` values is hashed to a bucket key; texts with Jaccard
    similarity s share a bucket with probability 1 - (1 - s^rows)^bands, which
    is above 0.99 from 0.75 on.  Each mail of a bucket is compared with the one
    of the smallest id, by all their shingles, and linked with it if they are
    similar enough; the groups are the connected components of these links.  So
    a bucket holding a third of the archive costs one comparison per mail.

    Returns message_id, group_id (the smallest id of the group) and
    group_size, for groups of two or more mails.
    """
    from missive.functions.text import words
    from missive.operators.graph import connected_components
    from missive.operators.store import latest_versions

    latest = latest_versions(mails, columns=("body",))
    tokens = latest.select("message_id", words(own_text("body")).alias("w")).where(F.size("w") > 0)
    n = F.size("w")
    starts = F.sequence(F.lit(1), F.greatest(n - shingle + 1, F.lit(1)))
    grams = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice("w", i, shingle), " "))))
    sets = written(tokens.select("message_id", grams.alias("g")), "shingle-sets")

    keys = F.array(*[F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
    # Written, as the rows of a bucket and its leader are both made of them.
    keyed = written(min_hashes(sets, bands * rows).select("message_id", keys.alias("keys")), "bucket-keys")
    buckets = keyed.select("message_id", F.explode("keys").alias("bucket"))
    led = with_group_value(buckets, "bucket", "message_id", F.min("message_id"), F.min, "leader")
    pairs = led.where("leader < message_id").select("leader", "message_id").distinct()
    compared = (pairs.join(sets, "message_id")
                .join(sets.select(F.col("message_id").alias("leader"), F.col("g").alias("h")), "leader"))
    common = F.size(F.array_intersect("g", "h"))
    edges = (compared.where(common >= similarity * (F.size("g") + F.size("h") - common))
             .select(F.col("leader").alias("u"), F.col("message_id").alias("v")))
    labels = connected_components(edges)
    sized = with_group_value(labels, "component", "node", F.count("*"), F.sum, "group_size")
    return sized.select(F.col("node").alias("message_id"), F.col("component").alias("group_id"), "group_size")
