"""Helpers for maintaining streaming state and protecting it from bursts of duplicate rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
)

from doublebill import operators as ops
from doublebill.incremental.lookups import (
    lookup_rows,
    lookup_settings,
    build_key_filter,
)
from doublebill.scratch import (
    materialize,
    materialize_with_size,
    materialize_with_count,
    scaled_partition_settings,
)
from doublebill.sources.store import Store, Table


def append_new_rows(
    store: Store,
    history: Table,
    batch: DataFrame,
    select_new_rows: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Append the batch rows missing from ``history``, a table sorted by user. Return the new rows and their count.

    ``select_new_rows`` returns the deduplicated new rows and may add columns. Its input is partitioned by user and
    contains the batch rows (``shift`` = 1) and at least those users' stored rows (``shift`` = 0). If there are too many
    users to broadcast, the full history is passed, because filtering it would shuffle it twice.
    """
    existing, batch_count = _read_batch_history(store, history, batch)
    combined = existing.withColumn("shift", lit(0)).unionByName(
        deduplicate_within_partitions(batch).withColumn("shift", lit(1))
    )
    with scaled_partition_settings(
        store.spark, batch_count + store.length(history)
    ), lookup_settings(store.spark):
        metrics = Observation()
        new_rows = materialize(
            select_new_rows(combined.repartition("user_id")).observe(
                metrics, count("*").alias("rows")
            )
        )
        store.accumulate(history, new_rows)
    return new_rows, metrics.get["rows"]


def _read_batch_history(
    store: Store, history: Table, batch: DataFrame
) -> tuple[DataFrame, int]:
    """Return a superset of the stored rows for the batch's users and the batch row count, scanning the batch once."""
    if not store.paths(history.name):
        return store.read(history), batch.count()
    batch_metrics = Observation()
    user_counts = (
        batch.groupBy("user_id")
        .count()
        .observe(batch_metrics, F.sum("count").alias("rows"))
    )
    users = materialize_with_count(user_counts.select("user_id"))
    existing = (
        lookup_rows(store, history, build_key_filter(users, ["user_id"]))
        if users.is_small
        else store.read(history)
    )
    return existing, batch_metrics.get["rows"] or 0


def append_new_watches_by_user(
    store: Store, history: Table, batch: DataFrame
) -> DataFrame:
    """Append new watches to ``history`` like :func:`append_new_rows`, but aggregate the batch to one row per user.

    Return the users with a new watch: new films in ``gained``, all existing films in ``kept``, and an empty ``lost``.
    """
    empty_array = array().cast("array<long>")
    updates = materialize(ops.baskets(batch)).select(
        "user_id", empty_array.alias("kept"), col("films").alias("gained")
    )
    with scaled_partition_settings(
        store.spark, store.read(history).count()
    ), lookup_settings(store.spark):
        if store.paths(history.name):
            existing = store.read(
                history,
                only=build_key_filter(
                    materialize_with_size(updates.select("user_id")), ["user_id"]
                ),
            )
            joined = ops.baskets(existing).join(updates, "user_id", "right")
            existing_films = coalesce("films", empty_array)
            updates = materialize(
                joined.select(
                    "user_id", existing_films, array_except("gained", existing_films)
                ).toDF(*updates.columns)
            )
        store.accumulate(
            history, updates.select("user_id", explode("gained").alias("movie_id"))
        )
    return updates.filter(size("gained") > 0).withColumn("lost", empty_array)


def deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch of a partition, without a shuffle.

    Unlike an aggregation, a stateful operator shuffles every row, so a heavily duplicated row would overload one task.
    Spark has no stateless deduplication operator for streams.
    """
    return stream.mapInArrow(_deduplicate_arrow_batches, stream.schema)


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
