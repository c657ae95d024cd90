"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are put in a steady shuffled order and their words
laid end to end, cut into blocks of equal size.  The points of a golden-ratio
sequence fall into the cumulative target shares of the sources, so that every
stretch of the schedule holds the sources near their shares; the k-th point of
a source is the slot of its k-th block.  The few slots that a source has beyond
its target go to the sources that lack some.  Blocks with a slot are taken.  A
source whose target exceeds its size starts over, up to a limit.

All of it is DataFrame operations.  Running totals are taken in two steps,
within small buckets and over the buckets' sums, so that no task has to order
all documents of a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.llm.work import store

WEIGHTS = (5, 2, 1)
REPEATS = 3
BLOCK = 2048  # words
BUCKET = 512  # documents or slots
CELLS = 1024

WORD = r"[^\x20\x09-\x0D]+"
# 2^32 divided by the golden ratio.
_GOLDEN, _RANGE = 2654435769, 1 << 32


def _before(df: DataFrame, value: str, within: list[str], bucket: str, order: list[str]) -> DataFrame:
    """Add ``before``, the sum of ``value`` over all earlier rows of the same ``within``."""
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda window: F.coalesce(F.sum(value).over(window), F.lit(0))
    sums = df.groupBy(*within, bucket).agg(F.sum(value).alias(value))
    bases = store(sums.select(*within, bucket, total(earlier(within, [bucket])).alias("base")), "bases")
    own = df.withColumn("own", total(earlier([*within, bucket], order)))
    return own.join(bases, [*within, bucket]).withColumn("before", F.col("base") + F.col("own")).drop("base", "own", bucket)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """How many words to take from each source.

    ``sizes`` has source and size.  The sources, in code point order with null
    last, get the weights in turn and share the sum of all sizes.  No target
    exceeds ``repeats`` times the source's size; what is left over goes to the
    others by weight.  Returns source_no, source, documents, source_size,
    target, and the source's share of the schedule as from_share and to_share.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sources.withColumn("source_no", number)
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights)))
               .withColumn("most", repeats * F.col("source_size"))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    # If the sources that fill up first are full, the others share the rest at this level a weight.
    filled = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    over = lambda c: F.coalesce(F.sum(c).over(filled), F.lit(0))
    level = ((F.sum("source_size").over(everything) - over("most"))
             / (F.sum("weight").over(everything) - over("weight")))
    sources = sources.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    sources = sources.withColumn("target", F.least(F.col("most").cast("double"), level * F.col("weight")))
    upto = F.sum("target").over(Window.orderBy("source_no")) / F.nullif(F.sum("target").over(everything), F.lit(0.0))
    return (sources.withColumn("to_share", upto)
            .withColumn("from_share", F.coalesce(F.lag("to_share").over(Window.orderBy("source_no")), F.lit(0.0)))
            .select("source_no", "source", "documents", "source_size", "target", "from_share", "to_share"))


def schedule_slots(sources: DataFrame) -> DataFrame:
    """Slots of the schedule, one for each block up to the targets: slot, source_no and block."""
    sources = sources.withColumn("blocks", F.ceil(F.round("target") / BLOCK))
    needed = sources.agg(F.sum("blocks")).first()[0] or 0
    point = F.col("slot") % (1 << 30) * _GOLDEN % _RANGE / _RANGE
    slots = (sources.sparkSession.range(needed).withColumnRenamed("id", "slot").withColumn("point", point)
             .withColumn("cell", F.floor(F.col("point") * CELLS)))
    # Equal cells of the unit interval turn the search for a point's source into a join on equality.
    cell = lambda share: F.least(F.floor(F.col(share) * CELLS), F.lit(CELLS - 1))
    spans = sources.where("to_share > from_share").select(
        "source_no", "from_share", "to_share", F.explode(F.sequence(cell("from_share"), cell("to_share"))).alias("cell"))
    found = (slots.join(spans, "cell").where("point >= from_share AND point < to_share")
             .select("slot", "source_no", F.lit(1).alias("one"), F.floor(F.col("slot") / BUCKET).alias("bucket")))
    found = store(_before(found, "one", ["source_no"], "bucket", ["slot"]).join(sources.select("source_no", "blocks"), "source_no")
                  .select("slot", "source_no", F.col("before").alias("block"), "blocks"), "slots")
    used = found.where("block < blocks").select("slot", "source_no", "block")
    # As many slots are left over as blocks lack one, a few for each source.
    counts = used.groupBy("source_no").agg(F.count("*").alias("n"))
    lacking = (sources.join(counts, "source_no", "left").withColumn("n", F.coalesce("n", F.lit(0))).where("n < blocks")
               .select("source_no", F.explode(F.sequence("n", F.col("blocks") - 1)).alias("block")))
    number = lambda *by: F.row_number().over(Window.orderBy(*by)).alias("number")
    spare = found.where("block >= blocks").select("slot", number("slot"))
    return used.union(spare.join(lacking.select("source_no", "block", number("block", "source_no")), "number")
                      .select("slot", "source_no", "block"))


def place_documents(docs: DataFrame, *keys: str) -> DataFrame:
    """Give every document its place in its source's shuffled order.

    Returns one row per row of ``docs`` (doc_id, source, text): doc_id, size
    (words; a null text has none), before (words of the source ahead of it),
    the source's columns of :func:`source_targets` and the columns ``keys`` of ``docs``.
    """
    sizes = store(docs.select("doc_id", "source", *keys, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "sizes")
    sources = store(source_targets(sizes), "sources")
    order = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    named = sources.select("source_no", F.col("source").alias("name"), "documents", "source_size", "target")
    rows = (sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("order", order)
            .withColumn("bucket", F.floor(F.pmod("order", F.lit(1 << 30)) / (1 << 30)
                                          * F.ceil(F.col("documents") / BUCKET))))
    return store(_before(rows, "size", ["source_no"], "bucket", ["order", "doc_id", "size"])
                 .drop("order", "documents"), "places")


def mix_sources(places: DataFrame, *keys: str) -> DataFrame:
    """The mixture as pieces of documents, with their slots in the schedule.

    ``places`` comes from :func:`place_documents`.  Returns doc_id, source_no,
    before, slot, place (words of the source taken before the piece, repeats
    counted), start (in the document, in words), n_words and the columns ``keys``
    of ``places``.  A piece ends where its document, its block or the target ends.
    """
    spark = places.sparkSession
    sources = store(source_targets(places.select("source", "size")), "sources")
    begins = F.transform(F.sequence(F.lit(0), F.lit(REPEATS - 1)), lambda k: F.col("before") + k * F.col("source_size"))
    parts = (places.where("size > 0").withColumn("end", F.round("target").cast("long"))
             .withColumn("begin", F.explode(begins)).where("begin < end")
             .withColumn("stop", F.least(F.col("begin") + F.col("size"), F.col("end")))
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / BLOCK),
                                                       F.floor((F.col("stop") - 1) / BLOCK))))
             .withColumn("place", F.greatest("begin", F.col("block") * BLOCK))
             .withColumn("n_words", F.least(F.col("stop"), (F.col("block") + 1) * BLOCK) - F.col("place")))
    return (parts.join(schedule_slots(sources), ["source_no", "block"])
            .select(*keys, "doc_id", "source_no", "before", "slot", "place", (F.col("place") - F.col("begin")).alias("start"), "n_words"))


def words_taken(docs: DataFrame) -> DataFrame:
    """How many words of each document the mixture takes, repeats counted.

    Returns one row per row of ``docs``: doc_id, size, source_size, target and taken.
    """
    places = place_documents(docs)
    taken = (mix_sources(places).groupBy("source_no", "before", F.coalesce("doc_id", F.lit(-1)).alias("id"))
             .agg(F.sum("n_words").alias("taken")))
    return (places.withColumn("id", F.coalesce("doc_id", F.lit(-1))).join(taken, ["source_no", "before", "id"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mixture, whole and with their columns, repeated as the mixture repeats them.

    A document stays for each time that its first word is taken, in the order of the schedule.
    """
    # Rows get a number of their own, as doc_id may be null or repeated; it is stored, as it would change if it was made again.
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    begins = mix_sources(place_documents(rows, "_row"), "_row").where("start = 0").select("_row", "slot", "place")
    return rows.join(begins, "_row").orderBy("slot", "place").select(*docs.columns)
