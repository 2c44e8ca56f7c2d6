"""Projection-based pattern growth for frequent itemsets and sequential patterns (PrefixSpan; Pei et al., 2001).

A projection has one row per ``pattern`` and distinct suffix (``rest``), the movies that follow the pattern in a user's
ordering; ``weight`` is the number of users with that suffix. Each iteration extends every pattern by one suffix item
and keeps the frequent results. Rows are keyed by both pattern and suffix, which avoids skew on popular patterns and
merges duplicate baskets. The partition count scales with the number of suffix entries to keep partition size stable.

Itemsets and sequences differ only in the sort key: any fixed movie order for itemsets, time for sequences. Each suffix
entry stores the number of strictly ``later`` entries, which allows ties in the sort key.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    desc,
    inline,
    lit,
    rank,
    sort_array,
    struct,
)

from doublebill.operators.ranking import first_n, with_position
from doublebill.scratch import (
    MaterializedTable,
    lookup,
    materialize,
    materialize_with_size,
    scaled_partition_settings,
    spread,
    partition_count_for,
)

# A pattern whose projection has at most this many entries is mined to completion in a single task.
TASK_ENTRIES = 4_000_000
# Maximum mean suffix length for single-task mining. Duplicates of a long basket have few entries but many patterns.
TASK_REST = 14

_GROWN = pa.schema({"pattern": pa.list_(pa.int64()), "support": pa.int64()})


def pattern_sort_order() -> list[Column]:
    """Return a total order by descending support, then length, then ids. An extension never outranks its prefix."""
    return [desc("support"), F.size("pattern"), col("pattern")]


def frequent_patterns(
    watches: DataFrame,
    order: Sequence[str],
    min_support: int,
    min_size: int = 1,
    k: int | None = None,
) -> DataFrame:
    """Mine each ``pattern`` that is strictly increasing in ``order`` and whose ``support`` is at least ``min_support``.

    If ``k`` is set, return only the top ``k`` patterns with at least ``min_size`` items, and prune prefixes that
    cannot lead to one of them.
    """

    def mine_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(islice(_mine_extensions(group, max(min_support, 1), min_size, k), k)),
            _GROWN,
        )

    spark = watches.sparkSession
    num_watches = watches.count()
    results = []
    with scaled_partition_settings(spark, num_watches):
        projection = materialize(
            _collapse(_initial_projection(watches, order, num_watches))
        )
    within_limits = F.sum(F.size("rest")) <= TASK_ENTRIES
    if k is None:
        within_limits &= F.sum(F.size("rest") * col("weight")) <= TASK_REST * F.sum(
            "weight"
        )
    fits_in_task = col("fits_a_task")
    for size in count(1):
        extended = _extend_patterns(projection)
        aggs = (
            F.sum("weight").alias("support"),
            within_limits.alias("fits_a_task"),
            F.sum(F.size("rest")).alias("entries"),
        )
        frequent = (
            extended.groupBy("pattern").agg(*aggs).filter(col("support") >= min_support)
        )
        level = materialize_with_size(
            first_n(frequent, pattern_sort_order(), k if size >= min_size else None)
        )
        extendable = extended.filter(F.size("rest") > 0)
        entry_counts = dict(
            level.table.groupBy(fits_in_task).agg(F.sum("entries")).collect()
        )
        results.append(level.table.drop("fits_a_task", "entries"))
        with scaled_partition_settings(spark, sum(entry_counts.values())):
            if entry_counts.get(True):
                local_patterns = MaterializedTable(
                    level.table.filter(fits_in_task), level.size
                )
                small = _collapse(
                    _balance_partitions(extendable, local_patterns, entry_counts[True]),
                    "task",
                )
                mined = small.groupBy("task", "pattern").applyInArrow(
                    mine_group, "pattern array<long>, support long"
                )
                results.append(materialize(mined))
            if False not in entry_counts:
                break
            large = extendable.join(
                level.lookup.filter(~fits_in_task), "pattern", "left_semi"
            )
            projection = materialize(
                _collapse(spread(large, "pattern", "rest", load=entry_counts[False]))
            )
    return first_n(
        reduce(DataFrame.unionByName, results).filter(F.size("pattern") >= min_size),
        pattern_sort_order(),
        k,
    )


def _initial_projection(
    watches: DataFrame, order: Sequence[str], load: int
) -> DataFrame:
    """Build the projection of the empty pattern: each user's movies, sorted ascending by the ``order`` columns."""
    num_later = (
        rank().over(Window.partitionBy("user_id").orderBy(*map(desc, order))) - 1
    )
    by_user = spread(watches, "user_id", load=load)
    entries = by_user.select(
        "user_id", struct(num_later.alias("later"), "movie_id").alias("entry")
    )
    suffixes = entries.groupBy("user_id").agg(
        sort_array(collect_list("entry"), asc=False).alias("rest")
    )
    return suffixes.select(
        array().cast("array<long>").alias("pattern"), "rest", lit(1).alias("weight")
    )


def _extend_patterns(projection: DataFrame) -> DataFrame:
    """Generate every one-item extension of each pattern from its suffix."""
    num_later = col("later")
    return projection.select("*", inline("rest")).select(
        array_append("pattern", col("movie_id")).alias("pattern"),
        F.slice("rest", F.size("rest") - num_later + 1, num_later).alias("rest"),
        "weight",
    )


def _collapse(projection: DataFrame, *by: str) -> DataFrame:
    return projection.groupBy(*by, "pattern", "rest").agg(
        F.sum("weight").alias("weight")
    )


def _balance_partitions(
    projection: DataFrame, patterns: MaterializedTable, load: int
) -> DataFrame:
    """Co-locate each pattern's rows in one partition (``task``). ``load`` is the sum of ``entries`` in ``patterns``.

    Hash partitioning could put several large projections together. Round-robin assignment in descending size order
    limits each partition to an even share plus one pattern.
    """
    num_partitions = partition_count_for(projection.sparkSession, load)
    ranked = with_position(patterns, [desc("entries"), "pattern"], "turn")
    assignments = lookup(
        ranked.select(
            "pattern", (col("turn") % num_partitions).cast("int").alias("task")
        )
    )
    return projection.join(assignments, "pattern").repartitionById(
        num_partitions, "task"
    )


def _mine_extensions(
    group: pa.Table, min_support: int, min_size: int, k: int | None
) -> Iterator[dict]:
    """Yield the frequent extensions of one pattern. Projections here are index arrays into the flattened suffixes.

    The search is best-first if ``k`` is set. Otherwise it is depth-first, which keeps few projections in memory.
    """
    suffixes = group["rest"].combine_chunks()
    lengths = suffixes.value_lengths().to_numpy()
    entries = suffixes.flatten()
    movie_ids, item_codes = np.unique(
        entries.field("movie_id").to_numpy(), return_inverse=True
    )
    num_later = entries.field("later").to_numpy()
    row_end = np.repeat(np.cumsum(lengths), lengths)
    weight = np.repeat(group["weight"].to_numpy(), lengths)
    frontier = []
    push, pop = (heapq.heappush, heapq.heappop) if k else (list.append, list.pop)

    def push_extensions(pattern: list[int], positions: np.ndarray) -> None:
        codes = item_codes[positions]
        support = np.bincount(codes, weight[positions]).astype(np.int64)
        frequent = np.flatnonzero(support >= min_support)
        size = len(pattern) + 1
        for code in frequent[np.argsort(-support[frequent], kind="stable")][
            : k if size >= min_size else None
        ]:
            push(
                frontier,
                (
                    -support[code],
                    max(size, min_size),
                    [*pattern, movie_ids[code]],
                    code,
                    positions,
                    codes,
                ),
            )

    push_extensions(group["pattern"][0].as_py(), np.arange(len(entries)))
    while frontier:
        neg_support, _, pattern, code, positions, codes = pop(frontier)
        if len(pattern) >= min_size:
            yield {"pattern": pattern, "support": -neg_support}
        matches = positions[codes == code]
        counts = num_later[matches]
        push_extensions(
            pattern,
            np.arange(counts.sum())
            + np.repeat(row_end[matches] - np.cumsum(counts), counts),
        )
