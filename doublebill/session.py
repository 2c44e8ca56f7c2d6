"""Spark session configuration scoped to a single step of a job."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``defaults`` for config keys that the session has not set, and unset those keys on exit."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
