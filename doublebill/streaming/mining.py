"""Incrementally maintain support counts, pair counts and association rules from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from doublebill import operators as ops
from doublebill.incremental import counts, watch_table
from doublebill.scratch import lookup
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments
from doublebill.sources.results import FILM_COUNTS, TITLED_RULES, WATCHES
from doublebill.sources.store import Store, Table, sum_deltas
from doublebill.streaming.runner import for_each_batch
from doublebill.streaming.state import append_new_watches_by_user

SUPPORTS = Table("supports", f"{FILM_COUNTS.schema}, frequent boolean")
COUNTED_WATCHES = Table("counted_watches", WATCHES.schema, order=tuple(ops.WATCH))


@validate_arguments
def track_supports(
    changes: DataFrame,
    ratings: DataFrame,
    store: Store,
    min_support: int = MIN_SUPPORT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``supports``, one row per watched movie, by applying a change stream to a stored ratings log."""

    def publish_supports(supports: DataFrame) -> None:
        store.replace(
            SUPPORTS, supports.withColumn("frequent", col("support") >= min_support)
        )

    def initialize_state() -> None:
        publish_supports(
            ops.item_support(watch_table.initialize_watches(store, ratings))
        )

    def process_batch(batch: DataFrame) -> None:
        support_deltas = ops.support_changes(
            watch_table.merge_and_diff(store, batch, ops.WATCH)
        )
        publish_supports(
            sum_deltas(
                store.read(SUPPORTS).drop("frequent").unionByName(support_deltas)
            )
        )

    store.once("start", initialize_state)
    return for_each_batch(changes, store, process_batch, interval)


def track_pair_counts(
    ratings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``film_counts`` and ``pair_counts``. Each batch pairs only its new watches with their users' movies."""
    return for_each_batch(
        ratings.select(*ops.WATCH),
        store,
        lambda batch: _count_new_watches(store, batch),
        interval,
    )


@validate_arguments
def track_rules(
    ratings: DataFrame,
    movies: DataFrame,
    store: Store,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish ``rules`` with movie titles after each batch, dropping rules that no longer meet the thresholds.

    Infrequent movies are counted too, so a movie's earlier watches are included when it becomes frequent.
    """
    titles = lookup(ops.current_catalogue(movies).select("movie_id", "title"))

    def process_batch(batch: DataFrame) -> None:
        _count_new_watches(store, batch)
        store.replace(
            TITLED_RULES,
            ops.name_rules(
                counts.get_current_rules(store, min_support, min_confidence), titles
            ),
        )

    return for_each_batch(
        ops.restrict_to_items(ratings.select(*ops.WATCH), titles),
        store,
        process_batch,
        interval,
    )


def _count_new_watches(store: Store, ratings: DataFrame) -> None:
    updated_baskets = append_new_watches_by_user(
        store, COUNTED_WATCHES, ops.identified(ratings)
    )
    existing_watches, new_watches = (
        updated_baskets.select(
            "user_id",
            explode(movies_column).alias("movie_id"),
            lit(delta).alias("shift"),
        )
        for movies_column, delta in (("kept", 0), ("gained", 1))
    )
    counts.update_counts(store, existing_watches.union(new_watches), updated_baskets)
