"""Track the most watched films over sliding windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from doublebill import operators as ops
from doublebill.functions.numbers import integer_divide
from doublebill.functions.times import SECONDS_PER_WEEK
from doublebill.scratch import lookup, scaled_partition_settings
from doublebill.settings import validate_arguments
from doublebill.sources.store import Store, Table, sum_deltas
from doublebill.streaming.runner import for_each_batch
from doublebill.streaming.state import append_new_rows

TRENDING = Table(
    "trending", "window_start long, rank long, movie_id long, viewers long"
)
VIEWINGS = Table(
    "viewings", "user_id long, movie_id long, week long", order=tuple(ops.WATCH)
)
WINDOW_COUNTS = Table(
    "window_counts", "window_start long, movie_id long, viewers long", fold=sum_deltas
)


@validate_arguments
def track_trending(
    ratings: DataFrame,
    store: Store,
    weeks: int = 4,
    k: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` films by distinct viewers over windows of ``weeks`` weeks that slide by one week.

    Each (user, film, week) is stored once. A micro-batch increments the counts of the windows affected by its new
    viewings, however late they arrive, and re-ranks only those windows.
    """

    def process_batch(batch: DataFrame) -> None:
        new_viewings, row_count = append_new_rows(
            store,
            VIEWINGS,
            batch,
            lambda viewings: _deduplicate_new_viewings(viewings, weeks),
        )
        with scaled_partition_settings(store.spark, row_count):
            deltas = store.accumulate(
                WINDOW_COUNTS, _count_new_viewers(new_viewings), reused=True
            )
        affected_windows = lookup(deltas.select("window_start").distinct())
        counts = store.read(
            WINDOW_COUNTS,
            only=lambda stored: stored.join(
                affected_windows, "window_start", "left_semi"
            ),
        )
        top_films = ops.top_per_group(
            counts, "window_start", [desc("viewers"), "movie_id"], k
        )
        store.replace(
            TRENDING,
            store.read(TRENDING)
            .join(affected_windows, "window_start", "left_anti")
            .unionByName(top_films),
        )

    weekly_viewings = ops.dated(ratings).select(
        *ops.WATCH, integer_divide(col("rated_at"), SECONDS_PER_WEEK).alias("week")
    )
    return for_each_batch(weekly_viewings, store, process_batch, interval)


def _deduplicate_new_viewings(viewings: DataFrame, weeks: int) -> DataFrame:
    """Return distinct new viewings with the start weeks of the ``first`` and ``last`` windows they count toward.

    A viewing counts toward windows in which it is the user's first viewing of the film and no stored viewing follows
    it. Only the last duplicate in sort order is considered, and a stored row sorts after all of its new duplicates.
    """
    week, is_new = col("week"), col("shift") == 1
    latest_first = Window.partitionBy(*ops.WATCH).orderBy(week.desc(), desc("shift"))
    next_stored_week = F.min(when(~is_new, week)).over(
        latest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_neighbors = viewings.withColumns(
        {"previous": lead(week).over(latest_first), "next_known": next_stored_week}
    )
    first_start = greatest(week - (weeks - 1), col("previous") + 1)
    last_start = least(week, col("next_known") - weeks)
    new_viewings = with_neighbors.filter(is_new & ~week.eqNullSafe(col("previous")))
    return new_viewings.select(
        *VIEWINGS.columns, first_start.alias("first"), last_start.alias("last")
    )


def _count_new_viewers(new_viewings: DataFrame) -> DataFrame:
    """Count the ``viewers`` that the new viewings add per window and film."""
    range_counts = (
        new_viewings.filter(col("first") <= col("last"))
        .groupBy("movie_id", "first", "last")
        .count()
    )
    windows = range_counts.withColumn("week", explode(sequence("first", "last")))
    week = col("week")
    return windows.groupBy(
        (week * SECONDS_PER_WEEK).alias("window_start"), "movie_id"
    ).agg(F.sum("count").alias("viewers"))
