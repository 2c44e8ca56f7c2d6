"""Audience segmentation using k-means on L2-normalized user watch vectors."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    size,
    sqrt,
    when,
)

from doublebill import operators as ops
from doublebill.functions.vectors import sparse_vector
from doublebill.scratch import materialize, materialize_with_size
from doublebill.settings import validate_arguments

log = logging.getLogger(__name__)

MAX_ITERATIONS = 60
# K-means has converged when no centroid moves further than this distance.
TOLERANCE = 0.005


class Segmentation(NamedTuple):
    """Clustering result.

    ``members`` holds each user's ``segment`` and squared ``distance`` to its centroid. ``centres`` holds each segment's
    ``users`` count and centroid ``weight`` per film.
    """

    members: DataFrame
    centres: DataFrame


@validate_arguments
def segment_users(
    watches: DataFrame, films: DataFrame, num_segments: int, seed: int = 0
) -> Segmentation:
    """Cluster the users who watched any of ``films``. With too few distinct vectors, each gets its own segment."""
    film_index = materialize_with_size(ops.index_items(films.select("movie_id")))
    vectors = ops.sparse_vectors(watches, film_index.table).withColumn(
        "value", 1 / sqrt(size("positions"))
    )
    assignments = _fill_empty_segments(
        materialize(_assign(materialize(vectors), num_segments, seed)), num_segments
    )

    # MLlib's centroids lag one iteration behind its assignments, so recompute them from the final members.
    entries = assignments.select(
        "user_id", "segment", "value", explode("positions").alias("movie_idx")
    )
    sizes = broadcast(assignments.groupBy("segment").agg(count("*").alias("users")))
    sums = (
        entries.groupBy("segment", "movie_idx")
        .agg(F.sum("value").alias("total"))
        .join(sizes, "segment")
    )
    centroids = materialize_with_size(
        sums.select(
            "segment",
            "users",
            "movie_idx",
            (col("total") / col("users")).alias("weight"),
        )
    )
    squared_norms = broadcast(
        centroids.table.groupBy("segment").agg(
            F.sum(col("weight") ** 2).alias("square")
        )
    )
    members = (
        entries.join(centroids.lookup, ["segment", "movie_idx"])
        .groupBy("user_id", "segment")
        .agg(F.sum(col("value") * col("weight")).alias("dot"))
        .join(squared_norms, "segment")
        .select(
            "user_id",
            "segment",
            greatest(1 - 2 * col("dot") + col("square"), lit(0.0)).alias("distance"),
        )
    )
    return Segmentation(
        members, centroids.table.join(film_index.lookup, "movie_idx").drop("movie_idx")
    )


def _assign(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """Fit k-means on the distinct vectors, weighted by user count, then assign each user to the nearest centroid."""
    if vectors.isEmpty():
        return vectors.withColumn("segment", lit(0).cast("long"))
    features = sparse_vector(col("width"), col("positions"), col("value"))
    training_df = materialize(
        vectors.groupBy("width", "positions", "value")
        .count()
        .withColumn("features", features)
    )
    model = KMeans(
        k=k, seed=seed, weightCol="count", maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(training_df)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning("the segments had not settled after %d iterations", MAX_ITERATIONS)
    predictions = model.transform(vectors.withColumn("features", features))
    return predictions.select(
        *vectors.columns, col("prediction").cast("long").alias("segment")
    )


def _fill_empty_segments(assignments: DataFrame, k: int) -> DataFrame:
    """Fill each empty segment by reassigning one vector from a segment with multiple distinct vectors."""
    used_segments = {
        segment for (segment,) in assignments.select("segment").distinct().collect()
    }
    for empty_segment in sorted(set(range(k)) - used_segments):
        bounds = assignments.groupBy("segment").agg(
            F.min("positions").alias("low"), F.max("positions").alias("high")
        )
        (vector_to_move,) = (
            bounds.filter(col("low") != col("high")).agg(F.max("high")).first()
        )
        if vector_to_move is None:
            break
        new_segment = when(
            col("positions") == lit(vector_to_move), empty_segment
        ).otherwise(col("segment"))
        assignments = materialize(assignments.withColumn("segment", new_segment))
    return assignments
