"""An inverted file (IVF) vector index of one-bit quantized codes, with full vectors stored separately for reranking."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exists,
    forall,
    isnotnull,
    size,
    sqrt,
    xxhash64,
)

from doublebill.functions.numbers import deterministic_uniform
from doublebill.llm.arrays import group_indices_by_key
from doublebill.llm.bit_codes import Quantizer
from doublebill.llm.inverted_file import (
    InvertedLists,
    fit_centroids,
    find_nearest_centroids,
)
from doublebill.llm.vectors import batch_by_length, matrix_to_lists, lists_to_matrix
from doublebill.operators.ranking import top_per_group
from doublebill.operators.skew import join_evenly
from doublebill.scratch import MaterializedTable, materialize, materialize_with_size

# Default approximate sample size for fitting centroids, in scalar values (vectors times dimensions).
SAMPLE_VALUES = 1 << 23
# Number of vectors a task processes at a time.
BLOCK_ROWS = 1024

_CODES_SCHEMA = "length long, list long, id long, code array<long>, corrections array<double>, distance double, norm double"


@dataclass(frozen=True)
class VectorIndex:
    """All materialized ``vectors``, the indexed subset (``listed``), its ``codes``, and IVF ``lists`` by dimension."""

    vectors: MaterializedTable
    listed: DataFrame
    codes: DataFrame
    lists: dict[int, InvertedLists]


def get_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> MaterializedTable:
    """Materialize one ``vector`` per non-null ``id``, keeping the lexicographically smallest finite, non-zero one."""
    df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    valid_df = df.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return materialize_with_size(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    )


def build_index(
    vectors: MaterializedTable, max_copies: int, sample_values: int = SAMPLE_VALUES
) -> VectorIndex:
    """Index the output of :func:`get_valid_vectors`, with separate inverted lists for each vector dimension.

    Centroids are fitted on about ``sample_values`` scalar values, sampled by id hash; encoding is not sampled.
    Duplicate vectors are indexed only under their ``max_copies`` smallest ids, because searches break ties by id.
    """
    indexed_df = _drop_excess_duplicates(vectors.table, max_copies)
    counts_by_dim = dict(indexed_df.groupBy(size("vector")).count().collect())
    sample_fraction = sample_values / max(
        sum(dim * count for dim, count in counts_by_dim.items()), 1
    )
    keyed_df = indexed_df.select(deterministic_uniform("id", 0).alias("draw"), "vector")
    sample = (
        keyed_df.filter(col("draw") < sample_fraction)
        .toArrow()
        .sort_by("draw")["vector"]
    )
    centroids = {}
    for dim, count in counts_by_dim.items():
        values = pc.list_flatten(
            sample.filter(pc.equal(pc.list_value_length(sample), dim))
        )
        centroids[dim] = fit_centroids(
            values.to_numpy().astype(float).reshape(-1, dim), count
        )

    codes_df = materialize(
        indexed_df.mapInArrow(
            lambda batches: _encode(batches, centroids), _CODES_SCHEMA
        )
    )
    distance = col("distance")
    agg_exprs = (
        F.count("*"),
        sqrt(avg(distance * distance)),
        F.max(distance),
        F.max("norm"),
    )
    dims, list_ids, *list_stats = map(
        np.asarray, codes_df.groupBy("length", "list").agg(*agg_exprs).toArrow().columns
    )
    lists_by_dim = {}
    for dim, row_indices in group_indices_by_key(dims):
        sizes, *other_stats = (
            np.bincount(list_ids[row_indices], values[row_indices], len(centroids[dim]))
            for values in list_stats
        )
        lists_by_dim[dim] = InvertedLists(
            centroids[dim], sizes.astype(np.int64), *other_stats
        )
    return VectorIndex(
        vectors, indexed_df, codes_df.drop("distance", "norm"), lists_by_dim
    )


def _drop_excess_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep up to ``max_copies`` rows per vector. Only hot hashes are compared; tasks prune them before the shuffle."""
    hashed_df = vectors.withColumn("hash", xxhash64("vector"))
    hot_hashes = materialize_with_size(
        hashed_df.groupBy("hash").count().filter(col("count") > max_copies)
    )
    if not hot_hashes.rows:
        return vectors
    capped_df = top_per_group(
        join_evenly(hashed_df, hot_hashes, "hash", "left_semi"),
        "vector",
        ["id"],
        max_copies,
    )
    remaining_df = join_evenly(hashed_df, hot_hashes, "hash", "left_anti")
    return remaining_df.select(vectors.columns).union(
        materialize(capped_df.select(vectors.columns))
    )


def _encode(
    batches: Iterator[pa.RecordBatch], centroids: dict[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to its nearest centroid and quantize it relative to that centroid."""
    quantizers = {}
    for batch in batches:
        for dim, row_indices in batch_by_length(batch["vector"], BLOCK_ROWS):
            if dim not in quantizers:
                quantizers[dim] = Quantizer.around(np.zeros(dim))
            vectors = lists_to_matrix(batch["vector"].take(row_indices))
            list_ids = find_nearest_centroids(vectors, centroids[dim])
            assigned_centroids = centroids[dim][list_ids]
            codes, corrections = (
                quantizers[dim].moved_to(assigned_centroids).encode(vectors)
            )
            yield pa.record_batch(
                {
                    "length": np.full(len(row_indices), dim),
                    "list": list_ids,
                    "id": batch["id"].take(row_indices),
                    "code": matrix_to_lists(codes),
                    "corrections": matrix_to_lists(corrections),
                    "distance": np.linalg.norm(vectors - assigned_centroids, axis=1),
                    "norm": np.linalg.norm(vectors, axis=1),
                }
            )
