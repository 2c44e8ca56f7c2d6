"""Community detection on the movie graph using the Louvain method (Blondel et al., 2008) with parallel moves.

Edges are weighted by shared viewers. Modularity is the fraction of edge weight within communities, minus the fraction
expected from movie popularity alone.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, max_by, struct, when

from doublebill.functions.numbers import deterministic_uniform
from doublebill.operators.rules import FrequentPairs, both_directions
from doublebill.scratch import MaterializedTable, materialize, materialize_with_size

# Fraction of nodes moved per iteration after the first. Halved whenever their combined moves do not improve modularity.
MOVE_FRACTION = 0.7
# A level has converged when the total modularity gain of all candidate moves is below this threshold.
MIN_MODULARITY_GAIN = 0.002


def find_communities(graph: FrequentPairs, seed: int = 0) -> DataFrame:
    """Return each movie's ``community_id`` (the smallest id in its community) with the community's size and cohesion.

    ``inside_share`` is the fraction of the community's edge weight that is internal, and ``expected_share`` is the
    fraction expected by chance. Both are null for an isolated movie, which forms a singleton community.
    """
    edges = both_directions(materialize(graph.pairs)).toDF("node", "other", "weight")
    total_weight = edges.agg(F.sum("weight")).first()[0]
    members = graph.films.table.select("movie_id", col("movie_id").alias("node"))
    while (
        total_weight
        and (assignments := _optimize_modularity(edges, total_weight, seed)) is not None
    ):
        members = _map_to_communities(members, assignments, "node")
        community_edges = _map_to_communities(
            _map_to_communities(edges, assignments, "node"), assignments, "other"
        )
        edges = materialize(
            community_edges.groupBy("node", "other").agg(
                F.sum("weight").alias("weight")
            )
        )
    members = materialize(members)
    internal_weight = F.sum(
        when(col("node") == col("other"), col("weight")).otherwise(0)
    )
    cohesion = edges.groupBy("node").agg(
        (internal_weight / F.sum("weight")).alias("inside_share"),
        (F.sum("weight") / (total_weight or 1)).alias("expected_share"),
    )
    sizes = members.groupBy("node").agg(
        F.min("movie_id").alias("community_id"), count("*").alias("community_size")
    )
    return members.join(sizes.join(cohesion, "node", "left"), "node").drop("node")


def _map_to_communities(
    df: DataFrame, assignments: DataFrame, column: str
) -> DataFrame:
    """Replace each node id in ``column`` with its community id, leaving unassigned nodes unchanged."""
    joined = df.join(assignments.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("home", column)).drop("home")


class _MoveEvaluation(NamedTuple):
    """The candidate moves, with the modularity, total gain and highest-gain node (``keenest``).

    ``nodes`` holds each node's current community (``home``), best candidate community (``offer``) and ``gain``.
    """

    nodes: DataFrame
    modularity: float
    gain: float
    keenest: int


def _optimize_modularity(
    edges: DataFrame, total_weight: int, seed: int
) -> DataFrame | None:
    """Run the Louvain local moving phase. Return each node's community as ``home``, or None if no node moved.

    In the first iteration all nodes may move, but only towards higher-degree nodes, so that no two swap communities.
    The highest-gain node moves in every iteration, which ensures progress however small the move fraction gets.
    """
    nodes = materialize_with_size(
        edges.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("home", col("node"))
    )
    best = initial = _evaluate_moves(
        edges, nodes.table, nodes, total_weight, only_upward=True
    )
    move_fraction = 1.0
    while best.gain >= MIN_MODULARITY_GAIN:
        seed += 1
        should_move = (col("gain") > 0) & (
            (deterministic_uniform("node", seed) < move_fraction)
            | (col("node") == best.keenest)
        )
        community = when(should_move, col("offer")).otherwise(col("home")).alias("home")
        trial = _evaluate_moves(
            edges, best.nodes.select("node", "degree", community), nodes, total_weight
        )
        if trial.modularity > best.modularity:
            best, move_fraction = trial, MOVE_FRACTION
        else:
            move_fraction /= 2
    return (
        None if best is initial else nodes.as_lookup(best.nodes.select("node", "home"))
    )


def _evaluate_moves(
    edges: DataFrame,
    assignments: DataFrame,
    nodes: MaterializedTable,
    total_weight: int,
    only_upward: bool = False,
) -> _MoveEvaluation:
    """Compute each node's modularity contribution in its current community and in each neighbouring community."""
    volumes = assignments.groupBy(col("home").alias("offer")).agg(
        F.sum("degree").alias("volume")
    )
    neighbours = assignments.select(
        col("node").alias("other"), col("home").alias("offer")
    )
    noop_moves = assignments.select(
        "node", col("home").alias("offer"), lit(0).alias("weight")
    )
    candidates = (
        edges.filter(col("node") != col("other"))
        .join(nodes.as_lookup(neighbours), "other")
        .select("node", "offer", "weight")
        .unionByName(noop_moves)
        .groupBy("node", "offer")
        .agg(F.sum("weight").alias("weight"))
        .join(nodes.as_lookup(volumes), "offer")
        .join(nodes.as_lookup(assignments), "node")
    )
    if only_upward:
        candidates = candidates.filter(
            array("volume", "offer") >= array("degree", "node")
        )
    is_current = col("offer") == col("home")
    degree = col("degree")
    volume_without_node = col("volume") - when(is_current, degree).otherwise(0)
    contribution = (
        col("weight") - degree * (volume_without_node / total_weight)
    ) / total_weight
    current_contribution = F.max(when(is_current, contribution))
    best_moves = materialize(
        candidates.filter(is_current | (contribution > 0))
        .groupBy("node", "degree", "home")
        .agg(
            max_by("offer", struct(contribution, "offer")).alias("offer"),
            current_contribution.alias("worth"),
            (2 * (F.max(contribution) - current_contribution)).alias("gain"),
        )
    )
    metrics = best_moves.agg(
        F.sum("worth"), F.sum("gain"), max_by("node", struct("gain", "node"))
    )
    return _MoveEvaluation(best_moves, *metrics.first())
