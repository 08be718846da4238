"""Graph algorithms built from joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, when, zeroifnull

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.operators.iteration import iterate
from creaseline.operators.joins import null_safe_join
from creaseline.session import materialize_parquet


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node in its connected component.

    ``edges`` has ``source`` and ``target`` columns and is treated as undirected. This alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count and shorten long paths geometrically.
    """
    ordered_edges = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    ordered_edges = materialize_parquet(ordered_edges.distinct())
    while not _is_star_forest(ordered_edges):
        ordered_edges = materialize_parquet(_small_star(_large_star(ordered_edges)))
    labelled = nodes.join(
        ordered_edges.withColumnRenamed("high", "node"), "node", "left"
    )
    return labelled.selectExpr(*nodes.columns, "coalesce(low, node) AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*aliased_columns(lowest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    rewired = null_safe_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    rewired = null_safe_join(edges, _min_neighbours(edges), ["high"]).selectExpr(
        "CASE WHEN low = lowest THEN high ELSE low END AS high", "lowest AS low"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf connected only to its centre."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        *aliased_columns(links="count(*)", is_leaf="bool_or(is_leaf)")
    )
    return nodes.filter("is_leaf AND links > 1").isEmpty()


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and PageRank ``score``.

    ``edges`` must have one row per ``source`` and ``target``, with a positive ``weight``. Scores
    sum to 1. Dangling nodes (no outgoing edges) distribute their score evenly across all nodes.

    Each score is a per-node term plus a term shared by all nodes. The shared term is stored once,
    on a virtual node with a null id. Each iteration then needs only one join and one aggregation,
    with no total to collect between iterations.
    """
    edges = materialize_parquet(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    )
    nodes = materialize_parquet(
        endpoints.groupBy("node").agg(*sum_columns("weight_in", "weight_out"))
    )
    uniform_prob = 1 / max(nodes.count(), 1)
    transitions = materialize_parquet(
        _transition_probabilities(edges, nodes, uniform_prob)
    )
    restart_prob = when(isnull("target"), uniform_prob).otherwise(0.0)
    updated_score = (
        damping * expr("sum(share * part)") + (1 - damping) * restart_prob
    ).alias("part")

    def propagate_scores(partial_scores: DataFrame) -> DataFrame:
        updated = (
            null_safe_join(transitions, partial_scores, ["source"])
            .groupBy("target")
            .agg(updated_score)
        )
        return updated.withColumnRenamed("target", "source")

    initial_scores = transitions.filter("source IS NULL").select(
        *aliased_columns(source="target", part=restart_prob)
    )
    partial_scores = iterate(
        initial_scores, propagate_scores, iterations
    ).withColumnRenamed("source", "node")
    shared_score = partial_scores.filter("node IS NULL").agg(F.sum("part")).first()[0]
    score = (zeroifnull("part") + shared_score).alias("score")
    return nodes.join(partial_scores, "node", "left").select(*nodes.columns, score)


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, uniform_prob: float
) -> DataFrame:
    """Return the ``share`` of its partial score that each ``source`` passes to each ``target``.

    Dangling nodes transition to the virtual null node. Its score applies to every node, so its
    transition weight to a target is the sum of all nodes' weights to that target.
    """
    outgoing = null_safe_join(
        edges, nodes.selectExpr("node AS source", "weight_out"), ["source"]
    )
    dangling_prob = when(expr("weight_out = 0"), uniform_prob).otherwise(0.0)
    node_transitions = outgoing.selectExpr(
        "source", "target", "weight / weight_out AS share"
    ).union(nodes.select("node", lit(None), dangling_prob))
    shared_transitions = node_transitions.groupBy("target").agg(*sum_columns("share"))
    return node_transitions.filter("share > 0").unionByName(
        shared_transitions, allowMissingColumns=True
    )
