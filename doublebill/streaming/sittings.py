"""Incremental per-user sessionization that handles late-arriving data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, size
from pyspark.sql.streaming import StreamingQuery

from doublebill import operators as ops
from doublebill.functions.times import MAX_TIMESTAMP
from doublebill.incremental.lookups import (
    build_user_pushdown_filter,
    lookup_rows,
    lookup_settings,
)
from doublebill.scratch import (
    materialize,
    materialize_with_count,
    scaled_partition_settings,
)
from doublebill.settings import validate_arguments
from doublebill.sources.store import Store, Table, sum_deltas
from doublebill.streaming.runner import for_each_batch

# Sessions are inserted with copies = 1 and retracted with copies = -1, so current sessions are those that sum to 1.
SESSIONS = Table(
    "sittings",
    "user_id long, started_at long, ended_at long, films array<long>, copies long",
    fold=sum_deltas,
    order=("user_id", "started_at"),
)


@validate_arguments
def track_sessions(
    ratings: DataFrame,
    store: Store,
    gap_seconds: int = ops.SITTING_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that keeps the stored sessions up to date.

    A session window would have to close sessions at a watermark, but an arbitrarily late row can still extend a session
    or merge two. Instead, each micro-batch retracts the stored sessions it may affect and rebuilds them with its rows.
    The batch's user IDs and time range are pushed down to the scan, which skips pages excluded by either filter.
    """

    def process_batch(batch: DataFrame) -> None:
        affected, span_count = _find_affected_sessions(store, batch, gap_seconds)
        if not span_count:
            return
        spans = (
            affected.withColumn("movie_id", explode("films"))
            .select(batch.columns)
            .unionByName(batch)
        )
        rebuilt = ops.sittings(spans, gap_seconds).withColumn("copies", lit(1))
        with scaled_partition_settings(store.spark, span_count):
            store.accumulate(
                SESSIONS,
                sum_deltas(rebuilt.unionByName(affected.withColumn("copies", lit(-1)))),
            )

    return for_each_batch(ops.moments(ratings), store, process_batch, interval)


def read_current_sessions(store: Store) -> DataFrame:
    """Return one row per session, including each user's latest session."""
    return store.read(SESSIONS).drop("copies")


def _find_affected_sessions(
    store: Store, batch: DataFrame, gap_seconds: int
) -> tuple[DataFrame, int]:
    """Return the stored sessions a batch may affect and the combined span count of those sessions and the batch.

    The batch is scanned once. Metrics for both the batch and the sessions are observed during materialization.
    """
    if not store.paths(SESSIONS.name):
        return store.read(SESSIONS), batch.count()
    user_aggs = (
        F.min("started_at").alias("earliest"),
        F.max("ended_at").alias("latest"),
        count("*").alias("spans"),
    )
    batch_aggs = (
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        F.sum("spans").alias("spans"),
    )
    batch_metrics = Observation()
    session_metrics = Observation()
    user_ranges = materialize_with_count(
        batch.groupBy("user_id")
        .agg(*user_aggs)
        .observe(batch_metrics, *batch_aggs)
        .drop("spans")
    )
    if not user_ranges.rows:
        return store.read(SESSIONS).limit(0), 0
    earliest, latest, span_count = (
        batch_metrics.get[name] for name in ("earliest", "latest", "spans")
    )
    max_start = min(latest + gap_seconds, MAX_TIMESTAMP)
    in_time_range = (col("ended_at") >= earliest - gap_seconds) & (
        col("started_at") <= max_start
    )
    within_gap = (
        greatest(col("earliest") - col("ended_at"), col("started_at") - col("latest"))
        <= gap_seconds
    )

    def filter_affected(
        stored: DataFrame, get_row_count: Callable[[], int]
    ) -> DataFrame:
        user_sessions = build_user_pushdown_filter(user_ranges.table, user_ranges.rows)(
            stored, get_row_count
        )
        return (
            user_sessions.filter(in_time_range)
            .join(user_ranges.lookup, "user_id")
            .filter(within_gap)
        )

    with lookup_settings(store.spark):
        matched = lookup_rows(store, SESSIONS, filter_affected)
        affected = materialize(
            matched.observe(session_metrics, F.sum(size("films")).alias("spans"))
        )
    return affected, span_count + (session_metrics.get["spans"] or 0)
