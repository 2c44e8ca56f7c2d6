"""Incrementally maintained film and pair counts, and the association rules derived from them."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, try_divide

from doublebill import operators as ops
from doublebill.operators import tallies
from doublebill.scratch import (
    MaterializedTable,
    lookup,
    materialize,
    materialize_with_size,
)
from doublebill.sources.results import FILM_COUNTS, PAIR_COUNTS
from doublebill.sources.store import Store, sum_deltas


def initialize_counts(store: Store, watches: DataFrame) -> None:
    """Compute and store the film and pair counts for the initial watches."""
    supports = store.replace(FILM_COUNTS, ops.item_support(watches))
    store.replace(PAIR_COUNTS, ops.pair_counts(watches, supports=supports))


def update_counts(
    store: Store, deltas: DataFrame, deltas_by_user: DataFrame | None = None
) -> None:
    """Apply the affected users' watch deltas to the stored counts without recounting other users.

    ``deltas_by_user`` optionally provides the same deltas as arrays; see
    :func:`doublebill.operators.pair_count_changes`.
    """
    metrics = Observation()
    by_film = materialize(
        ops.item_support(deltas, ["shift"]).observe(
            metrics, F.sum("support").alias("watches")
        )
    )
    store.accumulate(
        FILM_COUNTS,
        ops.support_changes(by_film.withColumn("shift", col("shift") * col("support"))),
    )
    supports = (
        sum_deltas(by_film.drop("shift"))
        if (metrics.get["watches"] or 0) >= tallies.MIN_WATCHES
        else None
    )
    store.accumulate(
        PAIR_COUNTS, ops.pair_count_changes(deltas, supports, deltas_by_user)
    )


def derive_rules_from_counts(
    supports: DataFrame, pairs: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Derive association rules from the full film and pair counts."""
    films = materialize_with_size(ops.frequent_items(supports, min_support))
    return ops.FrequentPairs(films, _filter_pairs_by_films(pairs, films)).rules(
        min_confidence
    )


def get_current_rules(
    store: Store, min_support: int, min_confidence: float
) -> DataFrame:
    """Derive association rules from the stored counts, summing deltas only for pairs that could yield a rule.

    A pair has at most one row per directory, so its largest delta times the number of directories is an upper bound on
    its count.
    """
    films = materialize_with_size(
        ops.frequent_items(store.read(FILM_COUNTS), min_support)
    )
    upper_bound = col("pair_support") * len(store.paths(PAIR_COUNTS.name))
    is_candidate = (
        try_divide(upper_bound, least("support_a", "support_b")) >= min_confidence
    )

    def filter_candidate_pairs(deltas: DataFrame) -> DataFrame:
        candidates = (
            ops.FrequentPairs(films, deltas)
            .with_supports()
            .filter(is_candidate)
            .select(*ops.PAIR)
        )
        return deltas.join(lookup(candidates), ops.PAIR, "left_semi")

    return ops.FrequentPairs(
        films, store.read(PAIR_COUNTS, only=filter_candidate_pairs)
    ).rules(min_confidence)


def _filter_pairs_by_films(pairs: DataFrame, films: MaterializedTable) -> DataFrame:
    for join_key in ops.PAIR:
        pairs = pairs.join(
            films.lookup.select(col("movie_id").alias(join_key)), join_key, "left_semi"
        )
    return pairs
