"""Communities of people who mostly reply to each other.

Modularity compares the weight of edges within communities with what the
members' activity alone would give.  The search for a high value works in levels
(Blondel et al., "Fast unfolding of communities in large networks", 2008): nodes
move to the neighbouring community that raises modularity most until none wants
to move, then communities become the nodes of a smaller graph.

All nodes look for a better community at once.  In each round about half of
them, drawn by a hash, may go, as neighbours would otherwise swap places for ever.
A community's total weight travels with its members' labels, so no task gathers
the members of a large community or the neighbours of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.operators.hot_keys import with_group_value
from missive.session import written


def _with_totals(labels: DataFrame) -> DataFrame:
    """Labels (node, community, degree) with the community's total degree."""
    return written(with_group_value(labels, "community", "node", F.sum("degree"), F.sum, "total"), "community-labels")


def _better_places(edges: DataFrame, labels: DataFrame, weight: float) -> DataFrame:
    """For each node that gains by moving, the neighbouring community where it gains most."""
    there = labels.select(F.col("node").alias("dst"), "community", "total")
    here = labels.select(F.col("node").alias("src"), F.col("community").alias("own"), "degree", F.col("total").alias("own_total"))
    near = (edges.join(there, "dst").join(here, "src").groupBy("src", "community")
            .agg(F.sum("weight").alias("shared"), *(F.first(c).alias(c) for c in ("total", "own", "degree", "own_total"))))
    at_home = F.col("community") == F.col("own")
    value = F.col("shared") - F.col("degree") * (F.col("total") - F.when(at_home, F.col("degree")).otherwise(0)) / (2 * weight)
    alone = -F.col("degree") * (F.col("own_total") - F.col("degree")) / (2 * weight)
    best = (near.select("src", "community", value.alias("value"), alone.alias("alone"), at_home.alias("at_home"))
            .groupBy("src").agg(F.max(F.struct("value", "community")).alias("best"),
                                F.coalesce(F.max(F.when(F.col("at_home"), F.col("value"))), F.first("alone")).alias("stay")))
    return best.where(F.col("best.value") > F.col("stay") + 1e-9 * weight).select(F.col("src").alias("node"), F.col("best.community").alias("to"))


def _settle(edges: DataFrame, nodes: DataFrame, weight: float, max_rounds: int) -> DataFrame:
    """Move the nodes of one level until hardly any gains by it."""
    labels = _with_totals(nodes.select("node", F.col("node").alias("community"), "degree"))
    n = labels.count()
    for turn in range(max_rounds):
        wishes = written(_better_places(edges, labels, weight), "community-moves")
        if wishes.count() <= n // 1000:
            break
        going = wishes.where(F.xxhash64("node", F.lit(turn)) % 2 == 0)
        labels = _with_totals(labels.join(going, "node", "left").select("node", F.coalesce("to", "community").alias("community"), "degree"))
    return labels


def communities(edges: DataFrame, src: str = "replier", dst: str = "author", weight: str = "n_replies",
                max_levels: int = 20, max_rounds: int = 30) -> DataFrame:
    """address, community_id (its smallest address) and community_size for every node of a graph.

    Edges count in both directions together, and loops don't count.
    """
    graph = (edges.where(F.col(src) != F.col(dst))
             .select(F.explode(F.array(F.struct(F.col(src).alias("src"), F.col(dst).alias("dst")),
                                       F.struct(F.col(dst).alias("src"), F.col(src).alias("dst")))).alias("e"), weight)
             .groupBy("e.src", "e.dst").agg(F.sum(weight).cast("double").alias("weight")))
    graph = written(graph, "community-edges")
    total = (graph.agg(F.sum("weight")).first()[0] or 0.0) / 2
    nodes = written(graph.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree")), "community-nodes")
    members = nodes.select(F.col("node").alias("address"), F.col("node").alias("community"))
    for _ in range(max_levels):
        labels = _settle(graph, nodes, total, max_rounds)
        merged = written(labels.select(F.col("community").alias("node"), F.col("total").alias("degree")).distinct(), "community-nodes")
        if merged.count() == nodes.count():
            break
        to = labels.select("node", F.col("community").alias("to"))
        members = written(members.withColumnRenamed("community", "node").join(to, "node").select("address", F.col("to").alias("community")), "community-members")
        graph = written(graph.join(to.toDF("src", "a"), "src").join(to.toDF("dst", "b"), "dst").where("a != b")
                        .groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight")), "community-edges")
        nodes = merged
    sized = with_group_value(members, "community", "address", F.count("*"), F.sum, "community_size")
    return (with_group_value(sized, "community", "address", F.min("address"), F.min, "community_id")
            .select("address", "community_id", "community_size"))
