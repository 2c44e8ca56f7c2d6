"""Apriori up to 2-itemsets, and the resulting association rules ("users who watch A also watch B").

The support threshold applies only to individual movies. Pairs of frequent movies are counted however rarely they
co-occur, so a rule's ``pair_support`` can be below the threshold.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, try_divide

from doublebill.operators.catalogue import name_pairs, name_rules, with_film_values
from doublebill.operators.cohort import load_watches, restrict_to_items
from doublebill.operators.pairs import PAIR, item_support, pair_counts
from doublebill.operators.watches import baskets
from doublebill.scratch import MaterializedTable, materialize, materialize_with_size
from doublebill.settings import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    NUM_MOVIES,
    validate_arguments,
)

RULE = ["antecedent", "consequent"]


@validate_arguments
def frequent_items(supports: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Filter to movies whose ``support`` is at least ``min_support``."""
    return supports.filter(col("support") >= min_support)


def prune_baskets(watches: DataFrame, frequent_movies: DataFrame) -> DataFrame:
    """Collect each user's frequent movies into ``films``, omitting users who have none."""
    return baskets(restrict_to_items(watches, frequent_movies))


def both_directions(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two directed (``antecedent``, ``consequent``) rows."""
    directions = [
        struct(col(lhs).alias("antecedent"), col(rhs).alias("consequent"))
        for lhs, rhs in (PAIR, reversed(PAIR))
    ]
    return pairs.select(
        inline(array(*directions)),
        *(name for name in pairs.columns if name not in PAIR),
    )


def rule_confidence(
    pairs: DataFrame, supports: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confidence (pair support divided by antecedent support) for both directions of each pair.

    Rules whose antecedent support is zero or missing are dropped.
    """
    antecedent_supports = supports.filter(col("support") > 0).select(
        *group_cols,
        col("movie_id").alias("antecedent"),
        col("support").alias("antecedent_support"),
    )
    confidence = try_divide("pair_support", "antecedent_support").alias("confidence")
    joined = both_directions(pairs).join(
        antecedent_supports, [*group_cols, "antecedent"]
    )
    return joined.select(
        *group_cols, *RULE, confidence, "pair_support", "antecedent_support"
    )


@validate_arguments
def confident_rules(
    rules: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter to rules whose ``confidence`` is at least ``min_confidence``."""
    return rules.filter(col("confidence") >= min_confidence)


class FrequentPairs(NamedTuple):
    """Results of the two Apriori passes: frequent movies with their support, and their pair counts."""

    films: MaterializedTable
    pairs: DataFrame

    def with_supports(self) -> DataFrame:
        """Return the pairs with each movie's support as ``support_a`` and ``support_b``."""
        return with_film_values(
            self.pairs,
            self.films.lookup,
            "support",
            support_a="movie_a",
            support_b="movie_b",
        )

    def scored(self) -> DataFrame:
        """Return both directions of every pair with their confidence."""
        return rule_confidence(self.pairs, self.films.lookup)

    def rules(self, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
        """Return rules meeting the threshold, as ``(antecedent, consequent, confidence, pair_support)``."""
        return confident_rules(self.scored(), min_confidence).drop("antecedent_support")


def pairs_among(watches: DataFrame, supports: DataFrame) -> FrequentPairs:
    """Count pairs of the movies in ``supports``. Other movies are filtered out before baskets are built."""
    movies = materialize_with_size(supports)
    pairs = pair_counts(
        restrict_to_items(watches, movies.lookup),
        longest=movies.rows,
        supports=movies.table,
    )
    return FrequentPairs(movies, pairs)


@validate_arguments
def mine_pairs(watches: DataFrame, min_support: int = MIN_SUPPORT) -> FrequentPairs:
    """Find frequent movies, then count their pairs. ``watches`` is scanned once per pass, so materialize it first."""
    return pairs_among(watches, frequent_items(item_support(watches), min_support))


@validate_arguments
def titled_pairs_and_rules(
    mined: FrequentPairs, titles: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> tuple[DataFrame, DataFrame]:
    """Return pairs and rules with titles. Both scan one materialized table, so repeated writes avoid recomputation."""
    pairs = materialize(name_pairs(mined.with_supports(), titles))
    directions = (
        struct(
            col(f"movie_{lhs}").alias("antecedent"),
            col(f"movie_{rhs}").alias("consequent"),
            try_divide("pair_support", f"support_{lhs}").alias("confidence"),
            "pair_support",
            col(f"title_{lhs}").alias("antecedent_title"),
            col(f"title_{rhs}").alias("consequent_title"),
        )
        for lhs, rhs in ("ab", "ba")
    )
    rules = confident_rules(pairs.select(inline(array(*directions))), min_confidence)
    return pairs.drop("support_a", "support_b"), rules


@validate_arguments
def mine_rules(
    movies: DataFrame,
    ratings: DataFrame,
    num_users: int | None = None,
    num_movies: int | None = NUM_MOVIES,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine a cohort's association rules, with titles, from a catalogue and ratings log. ``None`` disables a limit."""
    watches, titles = load_watches(movies, ratings, num_users, num_movies)
    return name_rules(
        mine_pairs(watches, min_support).rules(min_confidence), titles.lookup
    )
