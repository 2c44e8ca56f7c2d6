"""Audience selection: k-core filtering of users and films, and greedy maximum coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, desc, explode

from doublebill.operators.cohort import restrict_to_items, restrict_to_users
from doublebill.operators.pairs import item_support
from doublebill.operators.rules import frequent_items
from doublebill.operators.watches import basket_sizes, baskets
from doublebill.scratch import materialize, materialize_with_size
from doublebill.settings import validate_arguments
from doublebill.sources.tables import create_small_dataframe


@validate_arguments
def dense_core(watches: DataFrame, min_films: int, min_viewers: int) -> DataFrame:
    """Return the largest subset of watches with at least ``min_films`` per user and ``min_viewers`` per film.

    Films and users below their thresholds are pruned alternately. The remaining films determine the remaining users,
    so the result has converged once an iteration removes no films.
    """
    core, previous_film_count = watches, None
    while True:
        films = materialize_with_size(frequent_items(item_support(core), min_viewers))
        if films.rows == previous_film_count:
            return core
        filtered_watches = restrict_to_items(core, films.lookup)
        active_users = basket_sizes(filtered_watches).filter(
            col("basket_size") >= min_films
        )
        core = materialize(restrict_to_users(filtered_watches, active_users))
        previous_film_count = films.rows


@validate_arguments
def audience_cover(watches: DataFrame, k: int) -> DataFrame:
    """Greedily select up to ``k`` films, each time choosing the film with the most viewers not yet covered.

    Each iteration scans the baskets once and counts viewers per film. The table is rematerialized without the covered
    baskets whenever they make up at least half of it.
    """
    uncovered_baskets = materialize(baskets(watches).select("films"))
    n_materialized = n_users = uncovered_baskets.count()
    selected, n_covered = [], 0
    while len(selected) < k and n_covered < n_users:
        if 2 * (n_users - n_covered) <= n_materialized:
            uncovered_baskets = materialize(uncovered_baskets)
            n_materialized = n_users - n_covered
        supports = item_support(
            uncovered_baskets.select(explode("films").alias("movie_id"))
        )
        movie_id, new_users = supports.orderBy(desc("support"), "movie_id").first()
        n_covered += new_users
        selected.append((len(selected) + 1, movie_id, new_users, n_covered))
        uncovered_baskets = uncovered_baskets.filter(~array_contains("films", movie_id))
    return create_small_dataframe(
        watches.sparkSession,
        selected,
        "pick_no long, movie_id long, new_users long, users_reached long",
    )
