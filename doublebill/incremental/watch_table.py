"""Merge-on-read watch table: the initial watches, overridden by the latest change for each user and film.

Merges never rewrite the initial watches, which are much larger than any batch. Deletes are kept as tombstones in the
decisions table, so an older, late-arriving ``put`` cannot restore a deleted watch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doublebill import operators as ops
from doublebill.incremental.lookups import (
    MAX_NAMED_USERS,
    ROWS_PER_NAME,
    lookup_rows,
    lookup_settings,
    build_key_filter,
)
from doublebill.scratch import (
    BROADCAST_BYTES,
    materialize,
    materialize_with_count,
    scaled_partition_settings,
)
from doublebill.sources.store import Store, Table
from doublebill.sources.tables import SCHEMAS

STARTING_WATCHES = Table(
    "starting_watches",
    "user_id long, movie_id long, rating double, rated_at long",
    order=tuple(ops.WATCH),
)
DECISIONS = Table(
    "decisions",
    "user_id long, movie_id long, changed_at long, change_id long, change_kind string, rating double",
    fold=ops.deciding_changes,
    order=tuple(ops.WATCH),
)
QUARANTINE = Table(
    "quarantine", SCHEMAS["rating_changes"], fold=lambda changes: changes.distinct()
)


def initialize_watches(store: Store, ratings: DataFrame) -> DataFrame:
    """Build the initial watches from a ratings log, then store and return them."""
    return store.replace(STARTING_WATCHES, ops.last_ratings(ratings))


def get_current_watches(store: Store) -> DataFrame:
    """Return the watches with all merged changes applied."""
    return ops.apply_decisions(store.read(STARTING_WATCHES), store.read(DECISIONS))


def merge_changes(store: Store, changes: DataFrame) -> None:
    """Merge a batch of changes into the table and quarantine the invalid ones."""
    store.append(QUARANTINE, changes.filter(~ops.is_valid_change()))
    store.accumulate(DECISIONS, ops.deciding_changes(changes))


def prefetch_initial_watches(
    store: Store, changes: DataFrame, batch_ids: Sequence[int]
) -> dict[int, DataFrame]:
    """Prefetch the initial watches for the users of several batches in a single scan, keyed by ``batch_no``.

    Return an empty dict if per-batch lookups are cheaper: either the batches have few enough users for page skipping,
    or each batch's users can be broadcast but the combined set cannot.
    """
    if len(batch_ids) < 2:
        return {}
    valid_df = changes.filter(ops.is_valid_change() & col("batch_no").isin(*batch_ids))
    users = materialize_with_count(valid_df.select("batch_no", "user_id").distinct())
    row_count = store.length(STARTING_WATCHES)
    can_skip_pages = users.rows / len(batch_ids) <= min(
        MAX_NAMED_USERS, row_count / ROWS_PER_NAME
    )
    # A per-batch lookup would broadcast only one of the two columns, so halve the size estimate.
    adds_shuffle = (
        not users.is_small and users.size / 2 / len(batch_ids) <= BROADCAST_BYTES
    )
    if can_skip_pages or adds_shuffle:
        return {}
    with scaled_partition_settings(store.spark, row_count):
        watches = (
            store.read(STARTING_WATCHES)
            .select(*ops.WATCH)
            .join(users.lookup, "user_id")
        )
        # Sort by batch so that each batch reads only its own Parquet pages.
        watches = materialize(watches.sortWithinPartitions("batch_no"))
    return {
        batch_id: watches.filter(col("batch_no") == batch_id) for batch_id in batch_ids
    }


def merge_and_diff(
    store: Store,
    changes: DataFrame,
    scope: Sequence[str],
    starting: DataFrame | None = None,
) -> DataFrame:
    """Merge a batch and return the resulting deltas; see :func:`~doublebill.operators.watch_shifts`.

    Only watches that match a change on the ``scope`` columns are shuffled, and only the pages for the batch's users are
    read. ``starting`` optionally provides those users' initial watches from :func:`prefetch_initial_watches`.
    """
    key_filter = build_key_filter(
        materialize_with_count(
            changes.filter(ops.is_valid_change()).select(*scope).distinct()
        ),
        scope,
    )
    if starting is None:
        starting = lookup_rows(store, STARTING_WATCHES, key_filter)
    previous_decisions = lookup_rows(store, DECISIONS, key_filter)
    previous_watches = ops.apply_decisions(
        starting.select(*ops.WATCH), previous_decisions
    )
    merged_decisions = ops.deciding_changes(
        previous_decisions.unionByName(changes.select(DECISIONS.columns))
    )
    with lookup_settings(store.spark):
        deltas = materialize(ops.watch_shifts(previous_watches, merged_decisions))
    merge_changes(store, changes)
    return deltas
