"""Graph algorithms over movies. Each pass is materialized to a scratch table to limit rework after executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, try_divide

from doublebill.operators.rules import RULE, FrequentPairs, both_directions
from doublebill.operators.skew import join_evenly
from doublebill.scratch import materialize, materialize_with_size
from doublebill.settings import validate_arguments

# Relative tolerance for path strengths, to ignore floating-point differences caused by multiplication order.
STRENGTH_TOLERANCE = 1e-14
WALK_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node id in its connected ``component``.

    Large-star/small-star contraction converges in a few passes, even for long paths (Kiveris et al., 2014). Only minima
    are aggregated, so the adjacency list of a high-degree node is never collected.
    """
    node = col("node")
    neighbour = col("other")
    min_node = col("lowest")
    edges = edges.select(greatest(*edges.columns), least(*edges.columns))
    while True:
        edges = materialize(
            edges.toDF("node", "other").filter(node != neighbour).distinct()
        )
        symmetric_edges = edges.union(edges.select(neighbour, node))
        is_centre_or_leaf = (F.min(neighbour) > node) | (count("*") == 1)
        nodes = materialize_with_size(
            symmetric_edges.groupBy(node).agg(
                least(F.min(neighbour), node).alias("lowest"),
                is_centre_or_leaf.alias("settled"),
            )
        )
        if nodes.table.filter(~col("settled")).isEmpty():
            return nodes.table.select(node, min_node.alias("component"))
        edges_to_larger = join_evenly(
            symmetric_edges.filter(neighbour > node), nodes, "node"
        )
        large_stars = edges_to_larger.select(
            neighbour.alias("node"), min_node.alias("other")
        )
        centres = large_stars.groupBy(node).agg(F.min(neighbour).alias("lowest"))
        edges = (
            large_stars.join(nodes.as_lookup(centres), "node")
            .select(neighbour, min_node)
            .union(centres)
        )


def rule_chains(rules: DataFrame) -> DataFrame:
    """Compute the rules' transitive closure, with the minimum ``hops`` and maximum confidence product per movie pair.

    Each pass joins the paths improved in the previous pass to all known paths, doubling the path length covered.
    """
    endpoints = ["from_movie", "to_movie"]
    edges = rules.select(*RULE, lit(1).cast("long"), "confidence", lit(True))
    paths = materialize_with_size(
        edges.toDF(*endpoints, "hops", "strength", "improved")
    )
    while not paths.table.filter("improved").isEmpty():
        suffixes = paths.lookup.drop("improved").toDF(
            "via", "to_movie", "more_hops", "factor"
        )
        extended = (
            paths.table.filter("improved")
            .withColumnRenamed("to_movie", "via")
            .join(suffixes, "via")
            .filter(col("from_movie") != col("to_movie"))
            .select(
                *endpoints,
                col("hops") + col("more_hops"),
                col("strength") * col("factor"),
                lit(None)
            )
        )
        existing = paths.table.select(
            *endpoints, "hops", "strength", col("strength").alias("before")
        )
        strength = F.max("strength")
        prev_strength = F.max("before")
        improved = prev_strength.isNull() | (
            strength > prev_strength * (1 + STRENGTH_TOLERANCE)
        )
        aggregations = (
            F.min("hops").alias("hops"),
            strength.alias("strength"),
            improved.alias("improved"),
        )
        paths = materialize_with_size(
            existing.union(extended).groupBy(*endpoints).agg(*aggregations)
        )
    return paths.table.drop("improved")


@validate_arguments
def pagerank(
    graph: FrequentPairs, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each movie's PageRank ``score``, with edges weighted by shared viewers.

    Iteration stops once a step's L1 change is at most ``tolerance`` times the total rank. Isolated movies receive only
    the teleport probability, so they are excluded from the iterations and added at the end.
    """
    edges = both_directions(materialize(graph.pairs)).toDF(
        "movie_id", "target", "weight"
    )
    nodes = materialize_with_size(
        edges.groupBy("movie_id").agg(
            F.sum("weight").alias("degree"), lit(1.0).alias("mass")
        )
    )
    ranks, delta = nodes.table, float(nodes.rows)
    while delta > tolerance * nodes.rows:
        for _ in range(WALK_STEPS_PER_PASS):
            contributions = nodes.as_lookup(
                ranks.select("movie_id", (col("mass") / col("degree")).alias("flow"))
            )
            incoming = edges.join(contributions, "movie_id").groupBy(
                col("target").alias("movie_id")
            )
            rank = 1 - damping + damping * F.sum(col("flow") * col("weight"))
            ranks = incoming.agg(F.sum("weight").alias("degree"), rank.alias("mass"))
        ranks = materialize(ranks.join(contributions, "movie_id"))
        delta = ranks.agg(
            F.sum(F.abs(col("mass") - col("flow") * col("degree")))
        ).first()[0]
    total_rank = nodes.rows + (1 - damping) * (graph.films.rows - nodes.rows)
    score = try_divide(coalesce("mass", lit(1 - damping)), lit(total_rank))
    return graph.films.table.join(ranks, "movie_id", "left").select(
        "movie_id", score.alias("score")
    )
