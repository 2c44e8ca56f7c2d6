"""Hamming-distance similarity join on fingerprints, using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` parts and give each part a radius of at least -1, with radii summing to ``distance - m + 1``.
Two fingerprints within Hamming distance ``distance`` are then within the radius in at least one part. Correlated bits
are grouped, so some parts of a fingerprint fall in dense buckets and others in sparse ones, and each fingerprint uses
the radii with the lowest estimated cost. The statistics affect only performance, never which matches are found.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from doublebill.llm.arrays import lengths_to_offsets, portions, ragged_indices
from doublebill.scratch import lookup

BITS = 64
# Histograms are built over cells of at most this many bits. The cells of a wider part are assumed to be independent.
CELL_BITS = 16
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 30
# A skewed bucket is split into tiles of about this many entries and this many probes.
TILE_SIDE = 1024
# Buckets with at most this many entries, and the probes those entries emit, are ignored when sizing tiles.
QUIET_ENTRIES = 16
# Batch size for candidate verification.
WORK_LIMIT = 1 << 20

BitPositions = Sequence[int]


def find_spanning_edges(
    fingerprints_df: DataFrame, distance: int, n_parts: int | None = None
) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within ``distance`` bits.

    ``fingerprints_df`` has one column of distinct longs and is scanned four times. By default, ``n_parts`` is derived
    from the row count. Each task reduces its verified edges to a spanning forest, so a large cluster of near-duplicates
    produces few rows.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must lie between 0 and {BITS - 1}")
    fingerprints_df = fingerprints_df.toDF("fingerprint")
    total, cooccurrences = _count_bit_cooccurrences(fingerprints_df)
    parts = group_correlated_bits(
        _compute_bit_correlations(total, cooccurrences),
        n_parts or choose_num_parts(total, distance),
    )
    index = _HammingIndex(
        distance,
        max(total, 1),
        parts,
        _compute_densities(fingerprints_df, parts, distance),
    )
    postings_df = fingerprints_df.mapInArrow(
        index.postings, "bucket long, fingerprint long, is_probe boolean"
    )
    tiles_df = _build_tiles(
        postings_df, _plan_skewed_bucket_grids(fingerprints_df, index)
    )
    return tiles_df.mapInArrow(
        lambda batches: _verify_candidates(batches, distance),
        "fingerprint long, linked long",
    )


def choose_num_parts(total: int, distance: int) -> int:
    """Return the cheapest part count for ``total`` uniformly distributed fingerprints, leaving radius to allocate."""

    def estimate_cost(n_parts: int) -> float:
        width = BITS // n_parts
        n_probes = sum(
            _hamming_ball_size(width, (distance - part) // n_parts)
            for part in range(n_parts)
        )
        return n_probes * (PROBE_COST + total / 2**width)

    return min(range(2, max(distance, 2) + 1), key=estimate_cost)


def group_correlated_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily build equal-width parts, at each step adding the bit most correlated with those already in the part."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, parts = list(range(BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            scores = (
                abs_correlations[np.ix_(unassigned, part)].sum(axis=1)
                if part
                else abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1)
            )
            part.append(unassigned.pop(scores.argmax()))
        parts.append(part)
    return parts


def allocate_radii(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest valid radii as ``[part, fingerprint]``, given costs as ``[part, radius + 1, fingerprint]``.

    A part with radius ``r`` uses ``r + 1`` bits of a budget that must total ``distance + 1``. Dynamic programming
    tracks the minimum cost of each budget over the parts processed so far.
    """
    _, n_budgets, size = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_budgets)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(size, n_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(size)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class _HammingIndex:
    """Assigns fingerprints to buckets and generates their probes.

    ``crowds[part][cell][d, value]`` is the fraction of fingerprints whose cell is exactly ``d`` bits from ``value``.
    """

    distance: int
    total: int
    parts: list[list[int]]
    crowds: list[list[np.ndarray]]

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one index entry per fingerprint and part, plus a probe for every bucket within its radii."""
        column_names = ["bucket", "fingerprint", "is_probe"]
        for fingerprints, part, buckets, radii in self._place(batches):
            yield pa.record_batch(
                [buckets, fingerprints, np.full(len(buckets), False)], column_names
            )
            for n_flips in range(radii.max(initial=-1) + 1):
                for rows, probe_buckets in self._around(
                    part, buckets, radii >= n_flips, n_flips
                ):
                    yield pa.record_batch(
                        [probe_buckets, fingerprints[rows], np.full(len(rows), True)],
                        column_names,
                    )

    def homes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the index bucket and probe radius for each fingerprint and part."""
        for _, _, buckets, radii in self._place(batches):
            yield pa.record_batch([buckets, radii], ["bucket", "radius"])

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each input bucket's entry count and the number of probes it sends to each target bucket.

        The input column ``reaching[r]`` is the number of the bucket's ``entries`` with a radius of at least ``r``.
        """
        column_names = ["bucket", "entries", "probes"]
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            probe_counts = (
                batch["reaching"].flatten().to_numpy().reshape(-1, self.distance + 1)
            )
            yield pa.record_batch(
                [buckets, batch["entries"], np.zeros_like(buckets)], column_names
            )
            for part, n_flips in product(
                range(len(self.parts)), range(self.distance + 1)
            ):
                has_probes = (buckets % len(self.parts) == part) & (
                    probe_counts[:, n_flips] > 0
                )
                for rows, probe_buckets in self._around(
                    part, buckets, has_probes, n_flips
                ):
                    yield pa.record_batch(
                        [
                            probe_buckets,
                            np.zeros_like(probe_buckets),
                            probe_counts[rows, n_flips],
                        ],
                        column_names,
                    )

    def _place(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Yield ``(fingerprints, part, buckets, radii)`` for each batch and part."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            radii = allocate_radii(
                np.stack(
                    [self._costs(fingerprints, part) for part in range(len(self.parts))]
                )
            )
            for part, bits in enumerate(self.parts):
                yield fingerprints, part, _extract_bits(fingerprints, bits) * len(
                    self.parts
                ) + part, radii[part]

    def _around(
        self, part: int, buckets: np.ndarray, is_selected: np.ndarray, n_flips: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks pairing each selected row with each bucket of the part exactly ``n_flips`` bits from its own."""
        if n_flips > len(self.parts[part]) or not is_selected.any():
            return
        masks = np.array(
            [
                sum(flips)
                for flips in combinations(
                    1 << np.arange(len(self.parts[part])), n_flips
                )
            ]
        )
        for rows in np.array_split(
            np.flatnonzero(is_selected),
            math.ceil(is_selected.sum() * len(masks) / WORK_LIMIT),
        ):
            values = buckets[rows, None] // len(self.parts) ^ masks
            yield rows.repeat(len(masks)), values.ravel() * len(self.parts) + part

    def _costs(self, fingerprints: np.ndarray, part: int) -> np.ndarray:
        """Return the estimated candidate count plus probe cost, for each radius (starting at -1) and fingerprint."""
        bits = self.parts[part]
        radii = range(self.distance + 1)
        values_by_cell = (
            _extract_bits(fingerprints, cell) for cell in _split_into_cells(bits)
        )
        density, *other_densities = (
            table[:, values] for table, values in zip(self.crowds[part], values_by_cell)
        )
        for cell_density in other_densities:
            density = np.stack(
                [
                    (density[: n_flips + 1] * cell_density[n_flips::-1]).sum(axis=0)
                    for n_flips in radii
                ]
            )
        n_probes = np.array(
            [[float(_hamming_ball_size(len(bits), radius))] for radius in radii]
        )
        return np.pad(
            self.total * density.cumsum(axis=0) + PROBE_COST * n_probes,
            ((1, 0), (0, 0)),
        )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n_flips) for n_flips in range(radius + 1))


def _split_into_cells(bits: BitPositions) -> list[BitPositions]:
    return [
        cell.tolist() for cell in np.array_split(bits, math.ceil(len(bits) / CELL_BITS))
    ]


def _extract_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _aggregate_counts(fingerprints_df: DataFrame, count, size: int) -> np.ndarray:
    """Apply ``count`` to each batch of fingerprints and sum the resulting arrays of length ``size``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    sparse_counts = (
        fingerprints_df.mapInArrow(count_partition, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    return totals


def _count_bit_cooccurrences(fingerprints_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and, for each pair of bits, the number of fingerprints with both set."""

    def count(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(BITS) & 1).astype(float)
        return np.append(bits.T @ bits, len(values)).astype(np.int64)

    counts = _aggregate_counts(fingerprints_df, count, BITS * BITS + 1)
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def _compute_bit_correlations(total: int, cooccurrences: np.ndarray) -> np.ndarray:
    joint_probs = cooccurrences / max(total, 1)
    marginal_probs = joint_probs.diagonal()
    stddev = np.sqrt(np.maximum(marginal_probs * (1 - marginal_probs), 1e-12))
    return (joint_probs - np.outer(marginal_probs, marginal_probs)) / np.outer(
        stddev, stddev
    )


def _compute_densities(
    fingerprints_df: DataFrame, parts: list[list[int]], distance: int
) -> list[list[np.ndarray]]:
    cells = [cell for bits in parts for cell in _split_into_cells(bits)]
    offsets = lengths_to_offsets(np.array([1 << len(cell) for cell in cells]))

    def count(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(values, cell), minlength=1 << len(cell))
                for cell in cells
            ]
        )

    histograms = iter(
        np.split(_aggregate_counts(fingerprints_df, count, offsets[-1]), offsets[1:-1])
    )
    return [
        [
            _expand_histogram_by_distance(next(histograms), len(cell), distance)
            for cell in _split_into_cells(bits)
        ]
        for bits in parts
    ]


def _expand_histogram_by_distance(
    histogram: np.ndarray, width: int, distance: int
) -> np.ndarray:
    """Compute the fraction of the histogram at each Hamming distance from each value, processing one bit at a time."""
    density = np.zeros((distance + 1, len(histogram)), np.float32)
    density[0] = histogram / max(histogram.sum(), 1)
    for bit in range(width):
        density[1:] += density[:-1, np.arange(len(histogram)) ^ 1 << bit]
    return density


def _plan_skewed_bucket_grids(
    fingerprints_df: DataFrame, index: _HammingIndex
) -> DataFrame:
    """Return the tile grid size (``rows``, ``columns``) for each skewed bucket, without generating any probes.

    Fingerprints are counted per index bucket, and the counts are propagated to the buckets within the probe radius.
    Small buckets are skipped, so a tile may get up to ``QUIET_ENTRIES`` extra probes from each bucket in that radius.
    """
    probe_counts = array(
        *(count_if(col("radius") >= n_flips) for n_flips in range(index.distance + 1))
    )
    by_bucket = fingerprints_df.mapInArrow(
        index.homes, "bucket long, radius long"
    ).groupBy("bucket")
    large_buckets_df = by_bucket.agg(
        F.count("*").alias("entries"), probe_counts.alias("reaching")
    ).filter(col("entries") > QUIET_ENTRIES)
    grid_dims = (
        greatest(ceil(F.sum(side) / TILE_SIDE), lit(1))
        for side in ("entries", "probes")
    )
    grids_df = (
        large_buckets_df.mapInArrow(
            index.loads, "bucket long, entries long, probes long"
        )
        .groupBy("bucket")
        .agg(*grid_dims)
    )
    return grids_df.toDF("bucket", "rows", "columns").filter(
        greatest("rows", "columns") > 1
    )


def _build_tiles(postings_df: DataFrame, grids_df: DataFrame) -> DataFrame:
    """Group the ``entries`` and ``probes`` of each bucket that has both, salting skewed buckets into bounded tiles."""
    is_probe = col("is_probe")
    fingerprint = col("fingerprint")
    rows = col("rows")
    columns = col("columns")
    salt = xxhash64("fingerprint")
    row_tiles = sequence(
        pmod(salt, rows) * columns, (pmod(salt, rows) + 1) * columns - 1
    )
    column_tiles = sequence(pmod(salt, columns), rows * columns - 1, columns)
    return (
        postings_df.join(lookup(grids_df), "bucket", "left")
        .fillna(1, ["rows", "columns"])
        .select(
            *postings_df.columns,
            explode(when(is_probe, column_tiles).otherwise(row_tiles)).alias("tile"),
        )
        .repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(
            collect_list(when(~is_probe, fingerprint)).alias("entries"),
            collect_list(when(is_probe, fingerprint)).alias("probes"),
        )
        .filter(array_min("entries") < array_max("probes"))
        .select("entries", "probes")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the smaller entries in its tile, and link each fingerprint to its component's minimum."""
    for batch in batches:
        entries, probes = (
            batch[side].flatten().to_numpy() for side in ("entries", "probes")
        )
        n_entries, n_probes = (
            batch[side].value_lengths().to_numpy() for side in ("entries", "probes")
        )
        entry_offsets = lengths_to_offsets(n_entries)[:-1].repeat(n_probes)
        candidate_counts = n_entries.repeat(n_probes)
        nodes = np.union1d(entries, probes)
        roots = np.arange(len(nodes))
        for chunk in portions(candidate_counts, WORK_LIMIT):
            probe_idx, positions = ragged_indices(candidate_counts[chunk])
            src = probes[chunk][probe_idx]
            dst = entries[entry_offsets[chunk][probe_idx] + positions]
            is_match = (dst < src) & (
                np.bitwise_count((src ^ dst).view(np.uint64)) <= distance
            )
            roots = _union_components(
                roots,
                np.searchsorted(nodes, src[is_match]),
                np.searchsorted(nodes, dst[is_match]),
            )
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"fingerprint": nodes[is_non_root], "linked": nodes[roots[is_non_root]]}
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which every node points to the smallest node of its component."""
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
