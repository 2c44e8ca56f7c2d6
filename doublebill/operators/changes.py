"""Change data capture (CDC) for ratings. The latest change per user and movie applies, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from doublebill.operators.watches import WATCH, identified


def is_valid_change() -> Column:
    """Check that a change has a user, movie and timestamp, and is a ``put`` or a ``delete``. Never null."""
    has_required = (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("changed_at").isNotNull()
    )
    return has_required & coalesce(col("change_kind").isin("put", "delete"), lit(False))


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each user and movie, by ``(changed_at, change_id)``."""
    latest = F.max(struct("changed_at", "change_id", "change_kind", "rating")).alias(
        "latest"
    )
    return (
        changes.filter(is_valid_change())
        .groupBy(*WATCH)
        .agg(latest)
        .select(*WATCH, "latest.*")
    )


def last_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and movie, keeping the last line's ``rating`` and ``rated_at`` even if null or invalid."""
    last_values = (
        max_by(name, "line_no").alias(name) for name in ("rating", "rated_at")
    )
    return identified(ratings).groupBy(*WATCH).agg(*last_values)


def apply_decisions(watches: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the latest changes to ``watches`` as upserts and deletes."""
    upserts = latest_changes.filter(col("change_kind") == "put").withColumnRenamed(
        "changed_at", "rated_at"
    )
    return watches.join(latest_changes, WATCH, "left_anti").unionByName(
        upserts.select(watches.columns)
    )


def watch_shifts(watches: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return each watch present before or after the changes, with ``shift`` 1 if inserted, -1 if deleted, else 0."""
    states = watches.select(*WATCH, lit(1).alias("before")).unionByName(
        latest_changes.select(
            *WATCH, (col("change_kind") == "put").cast("int").alias("after")
        ),
        allowMissingColumns=True,
    )
    before = coalesce(F.max("before"), lit(0))
    after = coalesce(F.max("after"), before)
    deltas = states.groupBy(*WATCH).agg(
        (after - before).alias("shift"), (after + before > 0).alias("ever")
    )
    return deltas.filter("ever").drop("ever")


def support_changes(deltas: DataFrame) -> DataFrame:
    """Return the net change in ``support`` per movie, omitting movies with no net change."""
    return (
        deltas.groupBy("movie_id")
        .agg(F.sum("shift").alias("support"))
        .filter(col("support") != 0)
    )
