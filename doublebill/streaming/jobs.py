"""Streaming jobs that read from ``inbox``, a landing directory in which files must appear atomically.

Each job stores its tables and checkpoint in ``output`` and resumes from there on restart. A micro-batch reads at most
``files_per_batch`` files. Without a trigger ``interval``, a job processes all available files and returns the current
result; with one, it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from doublebill.functions.text import join_with_commas
from doublebill.operators import SITTING_GAP
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments
from doublebill.sources.csv_files import read_text_splits
from doublebill.sources.data_folder import read_table
from doublebill.sources.results import PAIR_COUNTS, TITLED_RULES
from doublebill.sources.store import Store
from doublebill.sources.tables import SCHEMAS
from doublebill.streaming.ingest import LEDGER, track_files
from doublebill.streaming.mining import (
    SUPPORTS,
    track_pair_counts,
    track_rules,
    track_supports,
)
from doublebill.streaming.sittings import read_current_sessions, track_sessions
from doublebill.streaming.suggestions import SUGGESTIONS, track_suggestions
from doublebill.streaming.trending import TRENDING, track_trending
from doublebill.streaming.watches import track_watches, read_watch_feed

__all__ = [
    "stream_distinct_watches",
    "stream_ingest_ratings",
    "stream_item_support",
    "stream_pair_counts",
    "stream_rule_suggestions",
    "stream_rules",
    "stream_sittings",
    "stream_trending_films",
]

FILES_PER_BATCH = 1000


@validate_arguments
def stream_ingest_ratings(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming ratings CSV files, appending valid rows exactly once and recording per-file counts."""
    store = Store(spark, output)
    track_files(
        read_text_splits(_create_stream_reader(spark, files_per_batch), inbox),
        store,
        interval,
    ).awaitTermination()
    return store.read(LEDGER)


@validate_arguments
def stream_distinct_watches(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate incoming ratings into a feed that emits each user-movie pair exactly once."""
    store = Store(spark, output)
    track_watches(
        _read_input_stream(spark, inbox, "ratings", files_per_batch), store, interval
    ).awaitTermination()
    return read_watch_feed(store)


@validate_arguments
def stream_item_support(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Maintain each movie's viewer count and frequent flag from a change stream on the data directory's ratings."""
    store = Store(spark, output)
    changes = _read_input_stream(spark, inbox, "rating_changes", files_per_batch)
    track_supports(
        changes, read_table(spark, data_dir, "ratings"), store, min_support, interval
    ).awaitTermination()
    return store.read(SUPPORTS)


@validate_arguments
def stream_pair_counts(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the co-occurrence count of every movie pair as ratings arrive."""
    store = Store(spark, output)
    track_pair_counts(
        _read_input_stream(spark, inbox, "ratings", files_per_batch), store, interval
    ).awaitTermination()
    return store.read(PAIR_COUNTS)


@validate_arguments
def stream_rules(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Maintain a table of association rules, with titles, for the data directory's movies as ratings arrive."""
    store = Store(spark, output)
    ratings = _read_input_stream(spark, inbox, "ratings", files_per_batch)
    movies = read_table(spark, data_dir, "movies")
    track_rules(
        ratings, movies, store, min_support, min_confidence, interval
    ).awaitTermination()
    return store.read(TITLED_RULES)


@validate_arguments
def stream_trending_films(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    weeks: int = 4,
    k: int = 10,
) -> DataFrame:
    """Track the top ``k`` movies by viewer count over multi-week windows that slide by one week."""
    store = Store(spark, output)
    ratings = _read_input_stream(spark, inbox, "ratings", files_per_batch)
    track_trending(ratings, store, weeks, k, interval).awaitTermination()
    return store.read(TRENDING)


@validate_arguments
def stream_sittings(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    gap_seconds: int = SITTING_GAP,
) -> DataFrame:
    """Sessionize incoming ratings by user to produce baskets for session-level mining."""
    store = Store(spark, output)
    track_sessions(
        _read_input_stream(spark, inbox, "ratings", files_per_batch),
        store,
        gap_seconds,
        interval,
    ).awaitTermination()
    return read_current_sessions(store).withColumn("films", join_with_commas("films"))


@validate_arguments
def stream_rule_suggestions(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend unwatched movies for each incoming rating, using rules mined from the data directory."""
    store = Store(spark, output)
    changes = _read_input_stream(spark, inbox, "rating_changes", files_per_batch)
    ratings = read_table(spark, data_dir, "ratings")
    track_suggestions(
        changes, ratings, store, min_support, min_confidence, interval
    ).awaitTermination()
    return store.read(SUGGESTIONS)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )


def _read_input_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int
) -> DataFrame:
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(inbox)
    )
