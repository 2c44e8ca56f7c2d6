"""Deduplicate streaming watches using Spark's state store, so micro-batches never rescan the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doublebill import operators as ops
from doublebill.sources.results import WATCHES
from doublebill.sources.store import Store
from doublebill.streaming.runner import start_query
from doublebill.streaming.state import deduplicate_within_partitions


def deduplicate_watches(ratings: DataFrame) -> DataFrame:
    """Return the first occurrence of each (user, film) pair in the stream."""
    return deduplicate_within_partitions(
        ops.identified(ratings).select(*ops.WATCH)
    ).dropDuplicates()


def track_watches(
    ratings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each new (user, film) pair to the ``watch_feed`` directory, which other streams can use as a source."""
    return start_query(
        deduplicate_watches(ratings)
        .writeStream.format("parquet")
        .option("path", _feed_path(store)),
        store,
        interval,
    )


def read_watch_feed(store: Store) -> DataFrame:
    """Read all watches written to the feed so far."""
    return store.spark.read.schema(WATCHES.schema).parquet(_feed_path(store))


def _feed_path(store: Store) -> str:
    return f"{store.folder}/watch_feed"
