"""Deduplicate the ratings log into watches: one row per user and movie.

Deduplication groups by both user and movie, with partial aggregation before the shuffle. This distributes a hot user
or movie across all tasks, and bounds each user's output rows by the number of movies.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lead,
    max_by,
    row_number,
    sort_array,
    struct,
)

from doublebill.scratch import materialize, scaled_partition_settings

WATCH = ["user_id", "movie_id"]
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0


def identified(ratings: DataFrame) -> DataFrame:
    """Filter to rows with non-null user and movie ids."""
    return ratings.filter(col("user_id").isNotNull() & col("movie_id").isNotNull())


def dated(ratings: DataFrame) -> DataFrame:
    """Filter to rows with non-null user and movie ids and a positive timestamp."""
    return identified(ratings).filter(col("rated_at") > 0)


def distinct_watches(
    ratings: DataFrame, user: str = "user_id", movie: str = "movie_id"
) -> DataFrame:
    """Return distinct ``(user_id, movie_id)`` rows, regardless of rating value.

    Set ``user`` and ``movie`` to other column names to mine any basket-item table, such as orders and products.
    """
    return identified(
        ratings.select(col(user).alias("user_id"), col(movie).alias("movie_id"))
    ).distinct()


def first_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row per user and movie, with the ``line_no`` of its first rating."""
    return identified(ratings).groupBy(*WATCH).agg(F.min("line_no").alias("line_no"))


def ordered_baskets(watches: DataFrame) -> DataFrame:
    """Aggregate :func:`first_ratings` per user into ``first_line``, sorted ``films`` and their ``lines``."""
    entries = sort_array(collect_list(struct("movie_id", "line_no")))
    aggs = F.min("line_no"), entries["movie_id"], entries["line_no"]
    return (
        watches.groupBy("user_id")
        .agg(*aggs)
        .toDF("user_id", "first_line", "films", "lines")
    )


def timed_watches(ratings: DataFrame) -> DataFrame:
    """Return one row per user and movie, with its earliest valid timestamp as ``rated_at``."""
    return dated(ratings).groupBy(*WATCH).agg(F.min("rated_at").alias("rated_at"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the last valid ``rating`` in the log for each user and movie, with its ``line_no``."""
    return (
        identified(ratings)
        .filter(col("rating").between(LOWEST_RATING, HIGHEST_RATING))
        .groupBy(*WATCH)
        .agg(
            max_by("rating", "line_no").alias("rating"),
            F.max("line_no").alias("line_no"),
        )
    )


def count_users(watches: DataFrame) -> int:
    """Count distinct users. ``watches`` is also counted to size the partitions, so materialize it first."""
    with scaled_partition_settings(watches.sparkSession, watches.count()):
        return watches.select("user_id").distinct().count()


def basket_sizes(watches: DataFrame) -> DataFrame:
    """Count each user's watches as ``basket_size``."""
    return watches.groupBy("user_id").agg(count("*").alias("basket_size"))


def baskets(watches: DataFrame) -> DataFrame:
    """Collect each user's distinct movies into the sorted array ``films``, bounded in length by the movie count."""
    return watches.groupBy("user_id").agg(
        sort_array(collect_set("movie_id")).alias("films")
    )


class Holdout(NamedTuple):
    """A train/test split with at most one held-out watch per user.

    ``training_log`` is the training set with a ``line_no`` that preserves per-user order, so it can be split again.
    """

    training: DataFrame
    held_out: DataFrame
    training_log: DataFrame


def hold_out_last(ratings: DataFrame, repeats: bool = True) -> Holdout:
    """Build a leave-last-out split in log order. Users with only one watch stay in the training set.

    Pass ``repeats=False`` to save a shuffle when the log is known to have no duplicate (user, movie) rows.
    """
    watches = first_ratings(ratings) if repeats else identified(ratings)
    user_window = Window.partitionBy("user_id").orderBy("line_no", "movie_id")
    row_num = row_number().over(user_window)
    is_held_out = (row_num > 1) & lead("movie_id").over(user_window).isNull()
    with scaled_partition_settings(ratings.sparkSession, ratings.count()):
        flagged = materialize(
            watches.select(*WATCH, is_held_out.alias("held"), row_num.alias("place"))
        )
    training_log = flagged.filter(~col("held")).select(
        *WATCH, col("place").alias("line_no")
    )
    return Holdout(
        training_log.select(*WATCH), flagged.filter("held").select(*WATCH), training_log
    )
