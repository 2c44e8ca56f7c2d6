"""Dense pair counting for datasets with many watches and few movies.

In such datasets every task sees the same pairs repeatedly. Each task keeps a dense array with one counter per possible
pair instead of a hash table and emits the nonzero counts, so catalogue size bounds its memory and output regardless of
log size. Partial counts are shuffled and summed in blocks, and only the totals are expanded into rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doublebill.scratch import spread

# The counter array for this many movies takes 150 MB.
MAX_FILMS = 6144
# Below this many watches, allocating the counters costs more than counting the pairs directly.
MIN_WATCHES = 2_000_000
CELLS_PER_BATCH = 1 << 15


def select_dense_film_ids(supports: DataFrame) -> np.ndarray | None:
    """Return the sorted movie ids in ``supports`` if dense counting is worthwhile, otherwise ``None``."""
    if dict(supports.dtypes)["movie_id"] != "bigint":
        return None
    movies = supports.select("movie_id", "support").coalesce(1).take(MAX_FILMS + 1)
    if len(movies) > MAX_FILMS or sum(support for _, support in movies) < MIN_WATCHES:
        return None
    return np.array(sorted({movie_id for movie_id, _ in movies} - {None}), np.int64)


def count_pairs_dense(baskets: DataFrame, ids: np.ndarray) -> DataFrame:
    """Sum basket ``weight`` per movie pair, omitting zeros. ``films`` must be ascending and a subset of ``ids``."""
    # Counters form a flattened lower-triangular matrix, with one row per movie and one cell per smaller movie id.
    row_starts = np.arange(len(ids) + 1) * np.arange(-1, len(ids)) // 2
    block_size = CELLS_PER_BATCH

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(row_starts[-1], np.int64)
        for batch in batches:
            codes = ids.searchsorted(batch["films"].flatten().to_numpy())
            sizes = batch["films"].value_lengths().to_numpy()
            weights = batch["weight"].to_numpy().astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            for position in range(1, sizes.max(initial=0)):
                in_bounds = sizes > position
                starts = starts[in_bounds]
                sizes = sizes[in_bounds]
                weights = weights[in_bounds]
                cells = (
                    row_starts[codes[starts + position], None]
                    + codes[starts[:, None] + np.arange(position)]
                )
                np.add.at(counts, cells.ravel(), np.repeat(weights, position))
        for offset in range(0, len(counts), block_size):
            block = counts[offset : offset + block_size]
            if len(nonzero := np.flatnonzero(block).astype(np.int32)):
                yield pa.record_batch(
                    {"first": [offset], "cells": [nonzero], "counts": [block[nonzero]]}
                )

    def merge_partial_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = np.zeros(block_size, np.int64)
        for batch in batches:
            np.add.at(
                block,
                batch["cells"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        nonzero = np.flatnonzero(block)
        cells = key[0].as_py() + nonzero
        rows = row_starts.searchsorted(cells, "right") - 1
        pair = {"movie_a": ids[cells - row_starts[rows]], "movie_b": ids[rows]}
        yield pa.record_batch(pair | {"pair_support": block[nonzero]})

    coalesced = baskets.select("films", "weight").coalesce(
        baskets.sparkSession.sparkContext.defaultParallelism
    )
    blocks = spread(
        coalesced.mapInArrow(
            count_partition, "first long, cells array<int>, counts array<long>"
        ),
        "first",
    )
    return blocks.groupBy("first").applyInArrow(
        merge_partial_counts, "movie_a long, movie_b long, pair_support long"
    )
