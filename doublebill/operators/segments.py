"""Rule mining for multiple user segments in a single pass over their baskets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    count_if,
    create_map,
    explode,
    least,
    lit,
    map_values,
    try_divide,
)

from doublebill.operators.catalogue import name_rules, with_film_values
from doublebill.operators.cohort import load_nested_cohorts, restrict_to_items
from doublebill.operators.pairs import PAIR, basket_pairs
from doublebill.operators.rules import RULE, both_directions, confident_rules
from doublebill.scratch import materialize_with_size
from doublebill.settings import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    NUM_MOVIES,
    validate_arguments,
)


def segment_counts(
    watches: DataFrame,
    segment_col: str,
    segments: Mapping[str | int, Column],
    is_frequent: Column,
) -> DataFrame:
    """Compute movie and pair support per segment, for both directions of each co-occurring pair.

    ``segments`` maps names to predicates on ``segment_col``; segments may overlap. ``is_frequent`` is a predicate on
    the ``viewers`` map that selects the movies to pair. The result has three maps from segment name to count, including
    zeros: ``viewers`` (antecedent support), ``consequent_viewers`` and ``shared`` (pair support).
    """
    counts = create_map(
        *(
            expr
            for name, predicate in segments.items()
            for expr in (lit(name), count_if(predicate))
        )
    )
    movies = materialize_with_size(
        watches.groupBy("movie_id").agg(counts.alias("viewers")).filter(is_frequent)
    )
    pairs = basket_pairs(
        restrict_to_items(watches, movies.lookup), [segment_col], longest=movies.rows
    )
    directed = both_directions(pairs.groupBy(*PAIR).agg(counts.alias("shared")))
    return with_film_values(
        directed,
        movies.lookup,
        "viewers",
        viewers="antecedent",
        consequent_viewers="consequent",
    )


@validate_arguments
def nested_cohort_rules(
    watches: DataFrame,
    sizes: Sequence[int],
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules over the first ``num_users`` users, for each cohort size in ``sizes``.

    A cohort contains the users whose ``tier`` in ``watches`` is below its size. A 0-based user index is a valid tier.
    """
    cohorts = {size: col("tier") < size for size in sizes}
    counts = segment_counts(
        watches, "tier", cohorts, array_max(map_values("viewers")) >= min_support
    )
    size = col("num_users")
    rules = (
        counts.select("*", explode("shared").alias("num_users", "pair_support"))
        .filter(
            least(col("viewers")[size], col("consequent_viewers")[size]) >= min_support
        )
        .filter(col("pair_support") > 0)
        .withColumn("confidence", try_divide("pair_support", col("viewers")[size]))
    )
    return confident_rules(rules, min_confidence).select(
        size.cast("long"), *RULE, "confidence", "pair_support"
    )


@validate_arguments
def cohort_sweep(
    movies: DataFrame,
    ratings: DataFrame,
    sizes: Sequence[int],
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    num_movies: int | None = NUM_MOVIES,
) -> DataFrame:
    """Mine titled rules over the first ``num_movies`` movies for every cohort size, at the cost of the largest one."""
    watches, titles = load_nested_cohorts(movies, ratings, sizes, num_movies)
    return name_rules(
        nested_cohort_rules(watches, sizes, min_support, min_confidence), titles.lookup
    )
