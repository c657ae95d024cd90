"""Graph algorithms over the reply graph, as iterative DataFrame jobs.

* Connected components: the alternating large-star / small-star algorithm
  of Kiveris et al., "Connected Components in MapReduce and Beyond"
  (2014).  Each step is one aggregation and one join over the edge list;
  it converges in O(log^2 n) rounds and never materialises pairs of
  neighbours, so a hub node with millions of partners stays a set of
  edges, which are dealt out over tasks.
* PageRank: power iteration with weighted out-edges and the mass of nodes
  without out-edges spread uniformly, as joins and aggregations.
* Triangles: edges are oriented from the lower-degree end to the higher
  (ties by name) before wedges are formed, so every node has at most
  O(sqrt(m)) out-neighbours (Suri and Vassilvitskii, "Counting Triangles
  and the Curse of the Last Reducer", 2011) and no hub expands into all of
  its neighbour pairs.

Iterative jobs checkpoint their state to the shared work folder every
round so that the plan stays short and lost executors recompute one
round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.operators.hot_keys import with_group_value
from missive.session import work_root, written


def undirected_edges(edges: DataFrame, src: str = "replier", dst: str = "author") -> DataFrame:
    """Distinct undirected edges (u < v) of a directed edge list, loops removed."""
    u = F.least(F.col(src), F.col(dst))
    v = F.greatest(F.col(src), F.col(dst))
    return (edges.where(F.col(src) != F.col(dst)).select(u.alias("u"), v.alias("v"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    # Each node links every strictly larger neighbour to the smallest member
    # of its closed neighbourhood.
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                           F.col("u").alias("v")))
    # No deduplication here: small-star takes minima and deduplicates its output.
    return (with_group_value(both, "u", "v", F.min("v"), F.min, "m").where(F.col("v") > F.col("u"))
            .select(F.least("u", "m").alias("u"), "v"))


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the smallest of them.
    return (with_group_value(edges, "v", "u", F.min("u"), F.min, "m")
            .select(F.col("m").alias("u"), F.explode(F.array("u", "v")).alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    # Converged when every node is the larger end of at most one edge and no
    # node is both a centre (smaller end) and a leaf (larger end): each
    # component is then a star around its smallest node.
    roles = (edges.select(F.col("u").alias("node"), F.lit(0).alias("leaf"))
             .unionByName(edges.select(F.col("v").alias("node"), F.lit(1).alias("leaf"))))
    bad = (roles.groupBy("node")
           .agg(F.sum("leaf").alias("as_leaf"), F.count("*").alias("seen"))
           .where((F.col("as_leaf") > 1) | ((F.col("as_leaf") >= 1) & (F.col("seen") > F.col("as_leaf")))))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node of an undirected edge list (u < v) with its component.

    Returns ``node, component`` where component is the smallest node of the
    component.  Alternates large-star and small-star rounds until the edges
    form a forest of stars, each centred on its component's smallest node.
    """
    work_root(edges.sparkSession)
    current = edges.select("u", "v").checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError(f"components not complete after {max_rounds} rounds")
    # Rounds keep every node in some edge, so the stars hold all of them.
    centres = current.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return current.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(centres)


def components_with_size(edges: DataFrame) -> DataFrame:
    """address, component_id and component_size for every node of the graph."""
    labels = connected_components(undirected_edges(edges))
    return (with_group_value(labels, "component", "node", F.count("*"), F.sum, "component_size")
            .select(F.col("node").alias("address"), F.col("component").alias("component_id"),
                    "component_size"))


def _pass_ranks(links: DataFrame, ranks: DataFrame, ones: DataFrame) -> DataFrame:
    # A node's rank goes to each block of its links.  A broadcast join would pass all
    # ranks through the driver in every round.
    none = F.lit(0).cast("long")
    sent = (ranks.where("blocks > 0")
            .select(F.col("node").alias("src"), F.explode(F.sequence(none, F.col("blocks") - 1)).alias("block"), "y"))
    passed = (links.join(sent.hint("shuffle_hash"), ["src", "block"])
              .select(F.col("dst").alias("node"), none.alias("blocks"), (F.col("y") * F.col("p")).alias("y")))
    return passed.unionByName(ones).groupBy("node").agg(F.max("blocks").alias("blocks"), F.sum("y").alias("y"))


def pagerank(edges: DataFrame, src: str = "replier", dst: str = "author",
             weight: str = "n_replies", damping: float = 0.85, rel_tol: float = 1e-6,
             max_rounds: int = 1000, check_every: int = 10, block_size: int = 100_000) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling-mass spreading.

    PR(v) = (1-d)/n + d * (sum_u PR(u) w(u,v) / W(u) + sum_{dangling u} PR(u) / n).

    Teleport and dangling mass give every node the same amount, so the ranks
    are proportional to the solution of y(v) = 1 + d * sum_u y(u) w(u,v) / W(u),
    and dividing y by its sum gives them.  A round is one join of the vector
    with the edge list and one aggregation, which starts before the shuffle.
    The out-edges of a node lie in blocks of about ``block_size``, and its rank
    goes to each of them, so no task meets all edges of a hub.
    The vector is checkpointed every ``check_every`` rounds, and iteration
    stops when the largest relative change over those rounds falls below
    ``rel_tol`` (the remaining error is then of the same order).
    """
    work_root(edges.sparkSession)
    e = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
         .select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("weight")))
    e = with_group_value(e, "src", "dst", F.sum("weight"), F.sum, "out_weight")
    e = with_group_value(e, "src", "dst", F.count("*"), F.sum, "n_out")
    block = F.pmod(F.xxhash64("dst"), F.ceil(F.col("n_out") / block_size))
    links = e.select("src", block.alias("block"), "dst", (damping * F.col("weight") / F.col("out_weight")).alias("p")).checkpoint()
    ends = links.select(F.col("src").alias("node"), (F.col("block") + 1).alias("blocks")).unionByName(
        links.select(F.col("dst").alias("node"), F.lit(0).cast("long").alias("blocks")))
    ones = ends.groupBy("node").agg(F.max("blocks").alias("blocks")).withColumn("y", F.lit(1.0)).checkpoint()
    ranks = previous = ones
    for i in range(1, max_rounds + 1):
        ranks = _pass_ranks(links, ranks, ones)
        if i % check_every == 0:
            ranks = ranks.checkpoint()
            change = (ranks.join(previous.select("node", F.col("y").alias("old")).hint("shuffle_hash"), "node")
                      .select(F.max(F.abs(F.col("y") - F.col("old")) / F.col("y"))).first()[0])
            previous = ranks
            if change is None or change < rel_tol:
                break
    else:
        raise RuntimeError(f"ranks not settled after {max_rounds} rounds")
    return ranks.select(F.col("node").alias("address"),
                        (F.col("y") / ranks.select(F.sum("y")).scalar()).alias("pagerank"))


def triangles(edges: DataFrame) -> DataFrame:
    """Per node with a neighbour: degree and closed triangles through it."""
    und = undirected_edges(edges)
    both = und.select(F.col("u").alias("node"), F.col("v").alias("nb")).unionByName(
        und.select(F.col("v").alias("node"), F.col("u").alias("nb")))
    # Written, as joins split a hub's rows only if both sides come straight from a shuffle.
    degree = written(both.groupBy("node").agg(F.count("*").alias("degree")), "degrees")
    # Orient each edge from the lower (degree, name) end to the higher end.
    d1 = degree.select(F.col("node").alias("u"), F.col("degree").alias("du"))
    d2 = degree.select(F.col("node").alias("v"), F.col("degree").alias("dv"))
    ranked = und.join(d1, "u").join(d2, "v")
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = ranked.select(F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("a"),
                             F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("b"))
    oriented = oriented.checkpoint()
    # Wedges a->b, a->c with b < c, closed when an oriented edge joins b and c.
    w1 = oriented.select("a", F.col("b").alias("x"))
    w2 = oriented.select("a", F.col("b").alias("y"))
    wedges = w1.join(w2, "a").where(F.col("x") < F.col("y"))
    closing = oriented.select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"))
    tri = wedges.join(closing, ["x", "y"], "left_semi")
    corners = (tri.select(F.explode(F.array("a", "x", "y")).alias("node"))
               .groupBy("node").agg(F.count("*").alias("triangles")))
    return (degree.join(corners, "node", "left")
            .select(F.col("node").alias("address"), "degree",
                    F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles")))


def cores(edges: DataFrame, src: str = "replier", dst: str = "author") -> DataFrame:
    """Per node with a neighbour: its neighbours (n_partners) and its core number.

    The core number is the largest k for which a node belongs to a set whose
    members each have k neighbours within it.  Every node begins with its degree
    and takes the h-index of its neighbours' numbers again and again, which ends at
    the core numbers (Lü et al., "The H-index of a network node", 2016).  Neighbours
    are counted by their number first, and there are few different numbers, so a hub
    is never gathered.
    """
    pairs = undirected_edges(edges, src, dst)
    pairs = written(pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))), "core-edges")
    state = written(pairs.groupBy(F.col("u").alias("node")).agg(F.count("*").alias("core")), "cores")
    partners = state.withColumnRenamed("core", "n_partners")
    at_least = Window.partitionBy("u").orderBy(F.desc("core"))
    while True:
        index = (pairs.join(state.withColumnRenamed("node", "v"), "v").groupBy("u", "core").agg(F.count("*").alias("n"))
                 .withColumn("n", F.sum("n").over(at_least)).groupBy(F.col("u").alias("node")).agg(F.max(F.least("n", "core")).alias("lower")))
        after = written(state.join(index, "node").select("node", F.least("core", "lower").alias("core"), (F.col("lower") < F.col("core")).alias("moved")), "cores")
        state = after.select("node", "core")
        if after.where("moved").isEmpty():
            break
    return partners.join(state, "node").select(F.col("node").alias("address"), "n_partners", "core")
