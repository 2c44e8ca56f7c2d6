"""Distributed ranks, limits and medians that avoid shuffling a large table or a whole group to a single task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from doublebill.scratch import (
    MaterializedTable,
    default_partition_count,
    lookup,
    materialize,
)
from doublebill.settings import validate_arguments

# A sorted limit sends this many rows from every partition to a single task. Larger limits rank in parallel instead.
MAX_SORTED_LIMIT = 10_000
# Bits of the value resolved per pass of the median search.
MEDIAN_BITS = 16
# Bits resolved per pass of the rank search. Each pass collects up to 2**RANK_BITS bucket counts per rank.
RANK_BITS = 12


def number_runs(rows: DataFrame, run_cols: Sequence[str], output_col: str) -> DataFrame:
    """Assign 0-based row numbers ordered by ``run_cols``, preserving input order within each run.

    A run is a contiguous range of one partition, such as a file split. Rows are materialized with their generated ids
    first, so task retries cannot change them. Only one row per run is shuffled to a single task to compute offsets.
    """
    with_ids = materialize(rows.withColumn("_serial", monotonically_increasing_id()))
    runs = with_ids.groupBy(*run_cols).agg(
        F.count("*").alias("length"), F.min("_serial").alias("first")
    )
    start = F.sum("length").over(Window.orderBy(*run_cols)) - col("length")
    offsets = lookup(runs.select(*run_cols, (start - col("first")).alias("_shift")))
    return with_ids.join(offsets, list(run_cols)).select(
        *rows.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def with_position(
    rows: DataFrame | MaterializedTable, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add each row's 0-based position in ``order``, sorting evenly sized range partitions in parallel.

    A table known to be small enough to broadcast is sorted in one partition, without a shuffle or materialization.
    """
    if isinstance(rows, MaterializedTable):
        if rows.is_small:
            return rows.table.coalesce(1).withColumn(
                output_col, row_number().over(Window.orderBy(*order)).cast("long") - 1
            )
        rows = rows.table
    sorted_df = rows.repartitionByRange(
        default_partition_count(rows.sparkSession), *order
    ).sortWithinPartitions(*order)
    return number_runs(
        sorted_df.withColumn("_range", spark_partition_id()), ["_range"], output_col
    ).drop("_range")


def get_rows_at_ranks(
    rows: MaterializedTable, order: Sequence[str], ranks: Sequence[int]
) -> dict[int, Row]:
    """Return the ``order`` columns of the rows at a few 0-based ``ranks``, omitting ranks past the end of the table.

    The first column must hold non-null integers with few duplicates. Large tables are not sorted: each pass builds a
    histogram of that column and narrows every search to one bucket, until the candidates are few enough to collect.
    """
    valid_ranks = sorted({rank for rank in ranks if rank < rows.rows})
    if not valid_ranks:
        return {}
    if rows.is_small:
        ranked = with_position(rows, order, "_rank")
        return dict(
            ranked.filter(col("_rank").isin(valid_ranks))
            .select("_rank", struct(*order))
            .collect()
        )

    def filter_candidates() -> DataFrame:
        return rows.table.filter(
            reduce(
                or_, (value.between(low, high) for low, high, _ in searches.values())
            )
        )

    value = col(order[0]).cast("long")
    min_value, max_value = rows.table.agg(F.min(value), F.max(value)).first()
    searches = {rank: (min_value, max_value, rank) for rank in valid_ranks}
    shift, max_count = (max_value - min_value).bit_length(), rows.rows
    while shift and max_count > MAX_SORTED_LIMIT:
        shift, max_count = max(shift - RANK_BITS, 0), 0
        histogram = sorted(
            filter_candidates().groupBy(shiftright(value, shift)).count().collect()
        )
        for rank, (low, _, offset) in searches.items():
            for bucket, count in (
                entry for entry in histogram if entry[0] >= low >> shift
            ):
                if offset < count:
                    break
                offset -= count
            searches[rank], max_count = (
                bucket << shift,
                (bucket + 1 << shift) - 1,
                offset,
            ), max(max_count, count)
    candidates = sorted(filter_candidates().select(*order).collect())
    return {
        rank: [row for row in candidates if row[0] >= low][offset]
        for rank, (low, _, offset) in searches.items()
    }


@validate_arguments
def first_n(rows: DataFrame, order: Sequence[Column | str], n: int | None) -> DataFrame:
    """Return the first ``n`` rows in ``order``, or all rows if ``n`` is ``None``."""
    if n is None:
        return rows
    if n <= MAX_SORTED_LIMIT:
        return rows.orderBy(*order).limit(n)
    return (
        with_position(rows, order, "_position")
        .filter(col("_position") < n)
        .drop("_position")
    )


@validate_arguments
def top_ranked(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows in ``order`` with a 1-based ``rank``, for reporting."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order)).cast("long"))
    )


@validate_arguments
def top_per_group(
    rows: DataFrame, group: str, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, so a hot key does not overload a task.
    """
    ranked = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(group).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("long"))


def lower_median(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Compute each group's exact ``median`` of a non-null integer column, using the lower median for even counts.

    Groups are not sorted. Each pass builds a histogram and narrows the search to the bucket containing the median, so
    a task processes a bounded histogram regardless of group size. ``rows`` is scanned once per pass.
    """
    group = list(group)
    min_value, max_value = rows.agg(F.min(value), F.max(value)).first()
    value_range = 0 if min_value is None else max_value - min_value
    group_window = Window.partitionBy(*group)
    candidates, carry_cols = rows, []
    target_rank = shiftright(F.sum("count").over(group_window) - 1, 1)
    for shift in reversed(range(0, max(value_range.bit_length(), 1), MEDIAN_BITS)):
        bucket = shiftright(col(value).cast("long"), shift)
        histogram = candidates.groupBy(
            *group, *carry_cols, bucket.alias("median")
        ).count()
        rows_below = F.sum("count").over(group_window.orderBy("median")) - col("count")
        median_buckets = histogram.withColumn(
            "wanted", target_rank - rows_below
        ).filter(col("wanted").between(0, col("count") - 1))
        if shift:
            bucket_lookup = lookup(median_buckets.select(*group, "median", "wanted"))
            candidates = (
                rows.withColumn("median", bucket)
                .join(bucket_lookup, [*group, "median"])
                .drop("median")
            )
            target_rank = col("wanted")
            carry_cols = ["wanted"]
    return median_buckets.select(*group, "median")
