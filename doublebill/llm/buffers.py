"""Session settings that limit off-heap memory use. Jobs apply them; operators never modify the session."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate, ParamSpec
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

# The JVM and Python each hold a few off-heap copies of an Arrow batch.
BUFFER_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# On a mounted file system, vectored reads save no requests, and each reader thread retains a buffer as large as a
# column chunk of text.
MOUNTED_STORAGE_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}

Settings = ParamSpec("Settings")
Job = Callable[Concatenate[SparkSession, Settings], DataFrame]


def limit_buffers(spark: SparkSession) -> None:
    """Apply any buffer settings not already set on the session. They are not reverted, because evaluation is lazy."""
    is_mounted = urlparse(spark.conf.get("spark.checkpoint.dir", "")).scheme == "file"
    for key, value in (
        BUFFER_CONF | (MOUNTED_STORAGE_CONF if is_mounted else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def with_small_buffers(job: Job[Settings]) -> Job[Settings]:
    """Decorate a job to call :func:`limit_buffers` on its session before running."""

    @wraps(job)
    def wrapper(
        spark: SparkSession, *args: Settings.args, **kwargs: Settings.kwargs
    ) -> DataFrame:
        limit_buffers(spark)
        return job(spark, *args, **kwargs)

    return wrapper
