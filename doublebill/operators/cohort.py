"""Cohort selection: the first N movies in the catalogue and the first N users to rate any of them."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    when,
)

from doublebill.operators.catalogue import current_catalogue
from doublebill.operators.ranking import first_n, get_rows_at_ranks
from doublebill.operators.watches import WATCH, distinct_watches, identified
from doublebill.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_size,
    materialize_with_count,
)
from doublebill.settings import NUM_MOVIES, validate_arguments

# The prefix scan starts with ROWS_PER_USER log rows per requested user and grows by a factor of WIDENING.
ROWS_PER_USER = 32
WIDENING = 8

ARRIVAL_ORDER = ["line_no", "user_id"]


def restrict_to_items(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Filter ``ratings`` to the movies in ``items``."""
    return ratings.join(items.select("movie_id"), "movie_id", "left_semi").select(
        *ratings.columns
    )


def restrict_to_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``ratings`` to the given ``users``."""
    return ratings.join(users.select("user_id"), "user_id", "left_semi").select(
        *ratings.columns
    )


@validate_arguments
def first_n_items(movies: DataFrame, n: int | None = NUM_MOVIES) -> DataFrame:
    """Return the current catalogue rows of the first ``n`` movies, by catalogue order rather than popularity."""
    return first_n(current_catalogue(movies), ["line_no", "movie_id"], n)


def leading_titles(movies: DataFrame, n: int | None) -> MaterializedTable:
    """Materialize the ``movie_id`` and ``title`` of the first ``n`` movies."""
    return materialize_with_size(first_n_items(movies, n).select("movie_id", "title"))


def user_arrivals(ratings: DataFrame) -> DataFrame:
    """Return each user with the ``line_no`` of their first movie rating."""
    return identified(ratings).groupBy("user_id").agg(F.min("line_no").alias("line_no"))


def opening_arrivals(
    ratings: DataFrame, users: int, items: DataFrame | None = None
) -> MaterializedTable:
    """Return each user's first ``line_no`` in a log prefix with more than ``users`` users, or else in the full log.

    If ``items`` is given, only ratings of those movies count. The prefix grows until it has enough users, so the first
    users of a large log are found exactly without grouping the full log by user. Its bound is pushed down to the scan.
    """
    total_rows, min_line, max_line = ratings.agg(
        count("*"), F.min("line_no"), F.max("line_no")
    ).first()
    eligible = ratings if items is None else restrict_to_items(ratings, items)
    prefix_rows = (users + 1) * ROWS_PER_USER
    while prefix_rows < total_rows:
        prefix = eligible.filter(
            col("line_no")
            <= min_line + (max_line - min_line) * prefix_rows // total_rows
        )
        if (first_seen := materialize_with_count(user_arrivals(prefix))).rows > users:
            return first_seen
        prefix_rows *= WIDENING
    return materialize_with_count(user_arrivals(eligible))


def nested_users(first_seen: MaterializedTable, sizes: Sequence[int]) -> DataFrame:
    """Return the largest cohort's users, each with a ``tier``: the largest cohort size that excludes them, or 0.

    A user is among the first ``size`` if and only if ``tier < size``. Only the first user outside each cohort is looked
    up, and the others are compared against those boundary rows. The last bound is pushed down to the scan.
    """

    def is_before(bound: Row) -> Column:
        line_no = col("line_no")
        return (line_no < bound.line_no) | (line_no == bound.line_no) & (
            col("user_id") < bound.user_id
        )

    bounds = get_rows_at_ranks(first_seen, ARRIVAL_ORDER, sizes)
    tier = lit(0)
    for size, bound in sorted(bounds.items()):
        tier = when(is_before(bound), tier).otherwise(size)
    users = (
        first_seen.table.filter(is_before(bounds[max(sizes)]))
        if max(sizes) in bounds
        else first_seen.table
    )
    return users.withColumn("tier", tier)


@validate_arguments
def first_n_users(ratings: DataFrame, n: int | None) -> DataFrame:
    """Return the first ``n`` users in the log with their first ``line_no``, or all users if ``n`` is ``None``."""
    if n is None:
        return user_arrivals(ratings)
    return nested_users(opening_arrivals(ratings, n), [n]).drop("tier")


class Cohort(NamedTuple):
    """The selected users' watches, and the ``movie_id`` and ``title`` of every selected movie, watched or not."""

    watches: DataFrame
    titles: MaterializedTable


@validate_arguments
def cohort_baskets(
    ratings: DataFrame,
    items: MaterializedTable,
    num_users: int | None,
    entry: str = "movie_id",
) -> MaterializedTable:
    """Materialize ``user_id`` and ``basket`` for the first ``num_users`` users to rate any of ``items``.

    A basket holds the sorted, distinct values of the ``entry`` column for the items the user rated. The ratings are
    shuffled once, with each user's entries deduplicated map-side.
    """
    selected = (
        identified(ratings).select("line_no", *WATCH).join(items.lookup, "movie_id")
    )
    if num_users is not None and _exceeds_prefix_scan(ratings, num_users):
        first_seen = opening_arrivals(ratings, num_users, items.lookup)
        selected = restrict_to_users(
            selected, first_seen.as_lookup(nested_users(first_seen, [num_users]))
        )
    baskets = _materialize_baskets(selected, entry)
    if num_users is not None and baskets.rows > num_users:
        baskets = replace(
            baskets, table=nested_users(baskets, [num_users]), counted=num_users
        )
    return replace(
        baskets,
        table=baskets.table.select("user_id", sort_array("basket").alias("basket")),
    )


@validate_arguments
def load_watches(
    movies: DataFrame,
    ratings: DataFrame,
    num_users: int | None = None,
    num_movies: int | None = NUM_MOVIES,
) -> Cohort:
    """Select the first ``num_movies`` movies, then the first ``num_users`` users to rate any. ``None`` means no limit.

    The watches are materialized for reuse across multiple passes.
    """
    if num_users is None:
        titles = leading_titles(movies, num_movies)
        return Cohort(
            materialize(
                distinct_watches(restrict_to_items(identified(ratings), titles.lookup))
            ),
            titles,
        )
    watches, titles = _load_cohort_tiers(movies, ratings, [num_users], num_movies)
    return Cohort(watches.drop("tier"), titles)


@validate_arguments
def load_nested_cohorts(
    movies: DataFrame,
    ratings: DataFrame,
    sizes: Sequence[int],
    num_movies: int | None = NUM_MOVIES,
) -> Cohort:
    """Materialize the largest cohort. Each watch's ``tier`` (see :func:`nested_users`) identifies the smaller ones."""
    return _load_cohort_tiers(movies, ratings, sizes, num_movies)


def _load_cohort_tiers(
    movies: DataFrame, ratings: DataFrame, sizes: Sequence[int], num_movies: int | None
) -> Cohort:
    """Load the largest cohort with its tiers. For a long log, only ratings by users found in its prefix are grouped.

    If the prefix would cover the full log, the log is read once into one row per user. The write counts those rows,
    which shows whether a limit is exceeded, and the tiers need no join. Each user's movies are deduplicated map-side.
    """
    titles = leading_titles(movies, num_movies)
    selected = restrict_to_items(identified(ratings), titles.lookup)
    if _exceeds_prefix_scan(ratings, max(sizes)):
        first_seen = opening_arrivals(ratings, max(sizes), titles.lookup)
        users = first_seen.as_lookup(nested_users(first_seen, sizes).drop("line_no"))
        return Cohort(
            materialize(selected.select(*WATCH).join(users, "user_id").distinct()),
            titles,
        )
    users = nested_users(_materialize_baskets(selected, "movie_id"), sizes)
    return Cohort(
        users.select("user_id", explode("basket").alias("movie_id"), "tier"), titles
    )


def _exceeds_prefix_scan(ratings: DataFrame, users: int) -> bool:
    """Check whether the log is longer than the initial prefix scanned for this number of users."""
    return ratings.count() > (users + 1) * ROWS_PER_USER


def _materialize_baskets(ratings: DataFrame, entry: str) -> MaterializedTable:
    """Materialize each user's first ``line_no``, and their distinct values of the ``entry`` column as ``basket``."""
    baskets = ratings.groupBy("user_id").agg(
        F.min("line_no").alias("line_no"), collect_set(entry).alias("basket")
    )
    return materialize_with_count(baskets)
