"""Bin packing of chunks into training sequences: exact fits first, then best-fit decreasing for the remainder.

Chunks of equal length are interchangeable, so layouts are planned on the length histogram, whose size depends on the
capacity rather than the corpus. Each chunk is then assigned a position by its rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
)

from doublebill.scratch import lookup, materialize, materialize_with_size
from doublebill.shards import write_shards
from doublebill.sources.tables import create_small_dataframe

# Maximum number of chunks combined to fill a gap exactly.
MAX_COMPLEMENT = 3

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


class Layout(NamedTuple):
    """The chunk ``lengths`` in a sequence, and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    repeats: int


def pack_chunks(
    chunks: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns, replacing any existing ones.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Duplicate rows each get their own
    position. Chunks of equal length are assigned positions in input order. A row with a null or non-positive length
    takes no space and gets nulls; a length above ``capacity`` raises an error. Empty input returns an empty DataFrame.

    Rows are materialized once with serial numbers, so a retried task cannot assign a position twice. Ranks come from
    per-partition counts and each input partition receives its own slots, so the rows are never shuffled at any scale.
    """
    # Longest first: Parquet estimates page sizes from earlier rows, so starting with short rows would create huge pages.
    rows = chunks.select(
        struct("*").alias("row"), col(length_col).cast("long").alias("length")
    )
    shards = write_shards(
        rows.withColumn("room", capacity - greatest("length", lit(0))), "room"
    )
    runs = materialize(
        shards.table.filter(col("length") > 0)
        .groupBy("length", "shard")
        .agg(F.count("*").alias("count"), F.min("serial").alias("run_serial"))
        .withColumn(
            "run_rank",
            F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
            - col("count"),
        )
    )
    histogram = runs.groupBy(least("length", lit(capacity + 1))).sum("count").collect()
    slots = lookup(
        create_small_dataframe(
            chunks.sparkSession,
            _assign_slots(plan_layouts(dict(histogram), capacity)),
            _SLOT_SCHEMA,
        )
    )

    candidates = shards.join(materialize_with_size(_group_slots_by_shard(runs, slots)))
    candidates = candidates.select(
        "row", "length", "serial", inline_outer(try_element_at("slots", "length"))
    )
    position = col("place")
    with_position = candidates.withColumn("place", col("serial") - col("first_serial"))
    passthrough_cols = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return with_position.filter(
        position.isNull() | position.between(0, col("places") - 1)
    ).select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        expr("first_sequence + place div copies").alias("sequence_id"),
        expr("first_offset + place % copies * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with its ``ids`` and the chunk start ``offsets``.

    Chunks without a sequence are dropped, and a chunk with null ids makes its sequence's ids null. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", col(ids_col).alias("ids")))
    )
    ids = aggregate(
        sorted_chunks["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    assigned_chunks = packed.filter(col("sequence_id").isNotNull())
    return assigned_chunks.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_chunks["offset"].alias("offsets")
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan layouts that use every chunk in a length-to-count histogram exactly once."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    pool = _ChunkPool(histogram, capacity)
    layouts, remaining_counts = [], {}
    for longest in sorted(histogram, reverse=True):
        while pool.counts[longest] and (lengths := pool.fill_sequence(longest)):
            required_counts = Counter(lengths)
            repeats = min(
                int(pool.counts[length]) // copies
                for length, copies in required_counts.items()
            )
            for length, copies in required_counts.items():
                pool.set_count(length, pool.counts[length] - repeats * copies)
            layouts.append(Layout(lengths, repeats))
        remaining_counts[longest] = int(pool.counts[longest])
        pool.set_count(longest, 0)
    return layouts + _best_fit_decreasing(remaining_counts, capacity)


class _ChunkPool:
    """Unassigned chunks, with a subset-sum index over combinations of up to three lengths.

    ``ways[k, total]`` counts the combinations of ``k`` available lengths that sum to ``total``. One lookup shows whether
    a gap can be filled, and row ``k - 1`` identifies the lengths that fill it.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in histogram.items():
            self.set_count(length, count)

    def set_count(self, length: int, count: int) -> None:
        """Set the number of available chunks of a length and update the index."""
        old_limit = min(self.counts[length], MAX_COMPLEMENT)
        new_limit = min(count, MAX_COMPLEMENT)
        self.counts[length] = count
        if old_limit != new_limit:
            sizes = range(1, MAX_COMPLEMENT + 1)
            for sign, max_copies, order in (
                (-1, old_limit, sizes),
                (1, new_limit, reversed(sizes)),
            ):
                for size in order:
                    for copies in range(
                        1, min(max_copies, size, self.capacity // length) + 1
                    ):
                        self.ways[size, copies * length :] += (
                            sign * self.ways[size - copies, : -copies * length]
                        )

    def fill_sequence(self, longest: int) -> tuple[int, ...] | None:
        """Find lengths that fill a sequence exactly, taking the longest chunks until the gap has an exact complement."""
        selected, gap, length = (), self.capacity, longest
        while length:
            if self.counts[length] <= selected.count(length):
                length -= 1
                continue
            selected, gap = (*selected, length), gap - length
            for size in range(MAX_COMPLEMENT + 1):
                if self.ways[size, gap] and (
                    solution := self._complete(selected, gap, size)
                ):
                    return solution
            length = min(length, gap)
        return None

    def _complete(
        self, selected: tuple[int, ...], gap: int, size: int
    ) -> tuple[int, ...] | None:
        """Add ``size`` chunks that fill the gap exactly. Prefer similar lengths to conserve short chunks."""
        if size == 0:
            return selected
        candidates = np.arange(gap // size, 0, -1)
        for length in candidates[
            (self.counts[candidates] > 0) & (self.ways[size - 1, gap - candidates] > 0)
        ].tolist():
            if self.counts[length] > selected.count(length):
                if solution := self._complete(
                    (*selected, length), gap - length, size - 1
                ):
                    return solution
        return None


def _best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Assign each chunk, longest first, where it leaves the least free space. Identical layouts are filled in bulk."""
    bins: list[tuple[int, Layout]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins, (length,))
            free_space, (lengths, repeats) = (
                bins.pop(best_index)
                if best_index < len(bins)
                else (capacity, ((), remaining))
            )
            copies = min(free_space // length, remaining)
            n_used = min(repeats, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    Layout(lengths + (length,) * copies, n_used),
                ),
            )
            if lengths and n_used < repeats:
                insort(bins, (free_space, Layout(lengths, repeats - n_used)))
            remaining -= n_used * copies
    return [layout for _, layout in bins]


def _assign_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a slot with a range of per-length ranks for each run of equal lengths in a layout."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in layouts:
        offset = 0
        for length, run in groupby(lengths):
            copies = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + copies * repeats, copies, sequence_id, offset
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats


def _group_slots_by_shard(runs: DataFrame, slots: DataFrame) -> DataFrame:
    """Build a per-shard map from chunk length to the ``slots`` it uses, with ranks converted to its serial numbers.

    Each slot appears at most once per row, so row size is bounded by the capacity.
    """
    run_rank = col("run_rank")
    first_rank = col("first_rank")
    end_rank = col("end_rank")
    slot = struct(
        (col("run_serial") + first_rank - run_rank).alias("first_serial"),
        (end_rank - first_rank).alias("places"),
        "copies",
        "first_sequence",
        "first_offset",
    )
    return (
        runs.join(slots, "length")
        .filter((first_rank < run_rank + col("count")) & (run_rank < end_rank))
        .repartition("shard")
        .groupBy("shard", "length")
        .agg(collect_list(slot).alias("slots"))
        .groupBy("shard")
        .agg(map_from_entries(collect_list(struct("length", "slots"))).alias("slots"))
    )
