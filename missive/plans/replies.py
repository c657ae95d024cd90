"""Reply graph jobs: edges, degrees, latency, components, influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missive.operators import communities, graph
from missive.operators import replies as ops
from missive.sources.tables import MAIL_ARCHIVE, read_table


def _mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MAIL_ARCHIVE)


def reply_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply edges as the original job computes them: parents must be replies."""
    return ops.reply_edges(_mails(spark, tables_dir), include_roots=False)


def reply_graph_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply connection, replies to thread starts included."""
    return ops.reply_edges(_mails(spark, tables_dir), include_roots=True)


def reply_graph_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full reply graph split by the month of the reply."""
    return ops.reply_edges(_mails(spark, tables_dir), include_roots=True, by_month=True)


def reply_graph_by_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full reply graph split by the mailing list of the reply."""
    return ops.reply_edges(_mails(spark, tables_dir), include_roots=True, by_list=True)


def reply_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reply_degrees(reply_graph_all(spark, tables_dir))


def mutual_repliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mutual_repliers(reply_graph_all(spark, tables_dir))


def reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reply_latency(_mails(spark, tables_dir)).drop("month")


def reply_latency_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latency_by_month(ops.reply_latency(_mails(spark, tables_dir)))


def approx_reply_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latency_quantiles(ops.reply_latency(_mails(spark, tables_dir)))


def orphan_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.orphan_replies(_mails(spark, tables_dir))


def reply_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of addresses in the undirected reply graph."""
    return graph.components_with_size(reply_graph_all(spark, tables_dir))


def address_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of addresses over the full reply graph."""
    return graph.pagerank(reply_graph_all(spark, tables_dir))


def reply_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triangles(reply_graph_all(spark, tables_dir))


def reply_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of addresses that mostly reply to each other."""
    return communities.communities(reply_graph_all(spark, tables_dir))


def reply_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far into the core of the community each address belongs."""
    return graph.cores(reply_graph_all(spark, tables_dir))
