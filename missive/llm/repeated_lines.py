"""Removal of runs of lines that stand in an earlier document as well.

Lines are hashed and winnowed: of every window of two lines, the one with the
smaller hash is selected, so that equal runs select equal lines.  Only selected
lines are listed, with the hashes of the lines beside them.  Where a selected
line occurs again, the match is extended to the lines before and after it.  The
first occurrence of each run of two lines stays and its later repeats go; the
windows of a longer match overlap, so that it goes as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.words import filled
from missive.llm.work import store

LONG = 50  # words that make a line a run of its own


def lines_with_words(text: bytes) -> list[tuple[int, bytes]]:
    """The lines that aren't white space, with their places among all lines."""
    return [(place, line) for place, line in enumerate(text.split(b"\n")) if line.strip()]


def fingerprints(lines: list[bytes]) -> Iterator[tuple[int, int, int | None, int | None, bool]]:
    """The selected lines of a text: (hash, place, hash of the line before, of the line after, whether it is long).

    A neighbour is named only if the line was selected in the window of both.
    """
    values = [xxhash.xxh3_64_intdigest(line) - 2**63 for line in lines]
    for place, (value, line) in enumerate(zip(values, lines)):
        before = values[place - 1] if place and value < values[place - 1] else None
        after = values[place + 1] if place + 1 < len(values) and value <= values[place + 1] else None
        long = len(line) >= 2 * LONG - 1 and len(line.split()) >= LONG
        if long or before is not None or after is not None:
            yield value, place, before, after, long


FOUND = pa.schema([("doc", pa.int64()), ("key", pa.int64()), ("fingerprint", pa.int64()), ("place", pa.int64()),
                   ("before", pa.int64()), ("after", pa.int64()), ("long", pa.bool_())])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc, key, *found)
                for doc, key, text in zip(batch["doc"].to_pylist(), batch["key"].to_pylist(), filled(batch["text"]))
                for found in fingerprints([line for _, line in lines_with_words(text)])]
        columns = zip(*rows) if rows else [()] * len(FOUND)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)


def _extended(found: DataFrame) -> DataFrame:
    """The runs around selected lines: fingerprint, side and neighbour tell runs apart; start and lines say where they are."""
    def run(side, neighbour, start, lines):
        return F.struct(F.lit(side).alias("side"), neighbour.alias("neighbour"), start.alias("start"), F.lit(lines).cast("long").alias("lines"))

    place = F.col("place")
    runs = F.array(F.when(F.col("before").isNotNull(), run(-1, F.col("before"), place - 1, 2)),
                   F.when(F.col("after").isNotNull(), run(1, F.col("after"), place, 2)),
                   F.when(F.col("long"), run(0, F.lit(0).cast("long"), place, 1)))
    return found.select("fingerprint", "doc", "key", F.explode(F.filter(runs, lambda r: r.isNotNull())).alias("r")).select("fingerprint", "doc", "key", "r.*")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
            if runs:
                places = [place for place, _ in lines_with_words(text)]
                gone = {places[i] for run in runs for i in range(run["start"], run["start"] + run["lines"])}
                text = b"\n".join(line for place, line in enumerate(text.split(b"\n")) if place not in gone)
            texts.append(text)
            counts.append(len(gone) if runs else 0)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary()), pa.array(counts, pa.int64())],
                                         names=["doc_id", "text", "n_removed"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete later repeats of runs of lines from the texts of ``docs`` (doc_id, text).

    A line goes if it lies in a run of two lines, or has LONG words, and that
    run or line occurs earlier: in a document with a smaller doc_id or further
    up in its own, without sharing a line with its first occurrence.  So the
    first occurrence of every line stays, and of ``a a a`` nothing goes.  Lines
    without words are passed over and stay.  Returns one row per input row:
    doc_id, text and n_removed (lines).  A null text stays null, and a row
    without doc_id comes after all others.  Rows that repeat doc_id and text are
    treated as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long").alias("doc"),
                       F.xxhash64("text").alias("key")).withColumn("text", F.col("text").cast("binary"))
    found = store(docs.mapInArrow(_fingerprints, "doc long, key long, fingerprint long, place long, before long, after long, long boolean"),
                  "fingerprints")
    shared = store(found.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint"), "shared-fingerprints")
    runs = store(_extended(found.join(shared, "fingerprint")), "runs")
    run = ["fingerprint", "side", "neighbour"]
    place = F.struct("doc", "key", "start")
    first = store(runs.groupBy(run).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-runs")
    apart = (F.struct("doc", "key") != F.struct("first.doc", "first.key")) | (F.col("start") >= F.col("first.start") + F.col("lines"))
    later = (runs.join(first, run).where(apart).groupBy("doc", "key")
             .agg(F.collect_set(F.struct("start", "lines")).alias("runs")))
    return (docs.join(later, ["doc", "key"], "left").select("doc_id", "text", "runs")
            .mapInArrow(_remove, "doc_id long, text binary, n_removed long")
            .withColumn("text", F.col("text").cast("string")))
