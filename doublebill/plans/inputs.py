"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from doublebill import operators as ops
from doublebill.scratch import materialize, scaled_partition_settings
from doublebill.sources.data_folder import read_table


def read_movies_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the catalogue and the ratings log."""
    return read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings")


def load_all_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all distinct watches, including films not in the catalogue, materialized to avoid rescanning the log."""
    ratings = read_table(spark, data_dir, "ratings")
    with scaled_partition_settings(spark, ratings.count()):
        return materialize(ops.distinct_watches(ratings))


def load_all_timed_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all timestamped watches, materialized to avoid rescanning the log."""
    return materialize(ops.timed_watches(read_table(spark, data_dir, "ratings")))


def load_all_frequent_pairs(
    spark: SparkSession, data_dir: str, min_support: int
) -> ops.FrequentPairs:
    """Compute frequent films and their pair counts over the full ratings log."""
    return ops.mine_pairs(load_all_watches(spark, data_dir), min_support)


def all_rules(
    spark: SparkSession, data_dir: str, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine association rules over the full ratings log."""
    return load_all_frequent_pairs(spark, data_dir, min_support).rules(min_confidence)
