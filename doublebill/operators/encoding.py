"""Contiguous indices for users and movies, and multi-hot encoding of watches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_repeat,
    arrow_udf,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    size,
    sort_array,
    transform,
    zip_with,
)

from doublebill.operators.catalogue import current_catalogue
from doublebill.operators.cohort import restrict_to_items
from doublebill.operators.ranking import with_position
from doublebill.scratch import MaterializedTable, materialize_with_size


def index_users(users: DataFrame | MaterializedTable) -> DataFrame:
    """Add ``user_idx``, the 0-based rank by ``user_id``, to a table with one row per user."""
    return with_position(users, ["user_id"], "user_idx")


def index_items(items: DataFrame | MaterializedTable) -> DataFrame:
    """Add ``movie_idx``, the 0-based rank by ``movie_id``, to a table with one row per movie."""
    return with_position(items, ["movie_id"], "movie_idx")


def item_titles(movies: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Return the ``movie_idx`` and current ``title`` of each catalogue movie, optionally restricted to ``items``."""
    catalogue = current_catalogue(
        movies if items is None else restrict_to_items(movies, items)
    )
    return index_items(catalogue.select("movie_id", "title")).select(
        "movie_id", "movie_idx", "title"
    )


def sparse_vectors(watches: DataFrame, item_index: DataFrame) -> DataFrame:
    """Encode each user's watches as a sparse binary vector: its ``width`` and sorted nonzero ``positions``."""
    indices = materialize_with_size(
        item_index.select("movie_id", col("movie_idx").cast("int"))
    )
    return (
        watches.join(indices.lookup, "movie_id")
        .groupBy("user_id")
        .agg(
            lit(indices.rows).cast("long").alias("width"),
            sort_array(collect_set("movie_idx")).alias("positions"),
        )
    )


def watch_vectors(sparse: DataFrame) -> DataFrame:
    """Convert the output of :func:`sparse_vectors` to a dense 0/1 array column, ``watched``."""
    # Emit each 1 with its preceding zeros. A sentinel 1 past the end supplies the trailing zeros and is sliced off.
    padded_positions = array_append("positions", col("width").cast("int"))
    gaps = zip_with(
        padded_positions,
        array_prepend("positions", -1),
        lambda pos, prev_pos: pos - prev_pos - 1,
    )
    segments = transform(
        gaps, lambda gap: concat(array_repeat(lit(0), gap), array(lit(1)))
    )
    dense = F.slice(flatten(segments), 1, col("width").cast("int"))
    return sparse.withColumn("watched", dense).drop("width", "positions")


def vectors_to_baskets(vectors: DataFrame) -> DataFrame:
    """Convert the dense 0/1 ``watched`` arrays to the ``width`` and ``positions`` format of :func:`sparse_vectors`."""

    def find_ones(watched: pa.Array) -> pa.Array:
        dense_offsets = np.append(
            0, np.cumsum(watched.value_lengths().fill_null(0).to_numpy())
        )
        flat_indices = np.flatnonzero(
            watched.flatten().to_numpy(zero_copy_only=False) == 1
        )
        sparse_offsets = flat_indices.searchsorted(dense_offsets)
        indices = flat_indices - np.repeat(dense_offsets[:-1], np.diff(sparse_offsets))
        return pa.ListArray.from_arrays(
            sparse_offsets, indices.astype(np.int32), mask=watched.is_null()
        )

    positions = arrow_udf(find_ones, "array<int>")("watched")
    return vectors.withColumns(
        {"width": size("watched").cast("long"), "positions": positions}
    ).drop("watched")
