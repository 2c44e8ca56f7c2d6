"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result that is read more than once, or that ends one pass of a loop, is written there as Parquet. That cuts its
lineage, outlives any executor and gives it a known size, which decides whether it may be broadcast.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from doublebill import files
from doublebill.session import default_settings

BROADCAST_BYTES = 16 * 1024 * 1024
# Sorting or grouping this many narrow rows takes about 100 MB per task.
ROWS_PER_TASK = 1_000_000

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="doublebill-"))
    return sc.getCheckpointDir()


@cache
def _create_run_folder(spark: SparkSession, parent: str) -> str:
    """Create a directory for this run's scratch tables. It is deleted when the application exits."""
    run_dir = f"{parent}/doublebill-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return run_dir


def _current_folder(spark: SparkSession) -> str:
    return _step_folder.get() or _create_run_folder(spark, get_checkpoint_folder(spark))


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current scratch directory."""
    return f"{_current_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory and delete it on exit, so that long-running jobs do not accumulate tables."""
    with files.temporary_directory(spark, _current_folder(spark), "step") as step_dir:
        token = _step_folder.set(step_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. ``options`` are passed to the Parquet writer."""
    return _write(df, scratch_path(df.sparkSession, "table"), options)


@dataclass(frozen=True)
class MaterializedTable:
    """A scratch table with its uncompressed size in bytes and, if recorded on write, its row count (``counted``)."""

    table: DataFrame
    size: int
    counted: int | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    @cached_property
    def rows(self) -> int:
        """The row count. Small tables are counted in a single partition to avoid a shuffle."""
        if self.counted is not None:
            return self.counted
        return (self.table.coalesce(1) if self.is_small else self.table).count()

    @cached_property
    def lookup(self) -> DataFrame:
        """The table as a join input, with a broadcast hint if it is small enough.

        Broadcasting avoids shuffling the other side, so its hot keys do not matter. Large tables fall back to a
        shuffle join, where adaptive query execution splits skewed partitions.
        """
        return self.as_lookup(self.table)

    def as_lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if this table is small. ``df`` must have no more rows than the table and a similar width."""
        return broadcast(df) if self.is_small else df


def materialize_with_size(df: DataFrame) -> MaterializedTable:
    """Materialize ``df`` without compression or dictionary encoding, so that file size reflects data size."""
    spark = df.sparkSession
    path = scratch_path(spark, "measured")
    table = _write(
        df, path, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    return MaterializedTable(table, files.get_directory_size(spark, path))


def materialize_with_count(df: DataFrame) -> MaterializedTable:
    """Like :func:`materialize_with_size`, but count rows on write so :attr:`MaterializedTable.rows` needs no job."""
    observation = Observation()
    materialized = materialize_with_size(
        df.observe(observation, count("*").alias("rows"))
    )
    return replace(materialized, counted=observation.get["rows"])


def lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a join input, broadcasting it if small; see :attr:`MaterializedTable.lookup`."""
    return materialize_with_size(df).lookup


def default_partition_count(spark: SparkSession) -> int:
    """Return a partition count that uses every core and is at least the configured number of shuffle partitions."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *(int(spark.conf.get(key, "1")) for key in conf_keys),
    )


def partition_count_for(spark: SparkSession, load: int) -> int:
    """Return a partition count for ``load`` rows that uses every core and caps tasks at about ``ROWS_PER_TASK``."""
    return max(default_partition_count(spark), load // ROWS_PER_TASK)


def spread(df: DataFrame, *keys: Column | str, load: int = 0) -> DataFrame:
    """Hash-partition ``df`` across all cores before a fan-out step. Spark would otherwise coalesce by input size.

    ``load`` is the total number of rows or array elements in that step. Larger values produce more partitions.
    """
    return df.repartition(partition_count_for(df.sparkSession, load), *keys)


def repartition_if_large(df: DataFrame, *keys: Column | str, load: int) -> DataFrame:
    """Like :func:`spread`, but skip repartitioning if ``load`` fits in a single task."""
    return spread(df, *keys, load=load) if load > ROWS_PER_TASK else df


def scaled_partition_settings(
    spark: SparkSession, load: int
) -> AbstractContextManager[None]:
    """Return a context manager that configures Spark to process ``load`` rows with more tasks, not larger ones."""
    num_tasks = load // ROWS_PER_TASK
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            default_partition_count(spark), num_tasks
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    return default_settings(
        spark, settings if num_tasks > spark.sparkContext.defaultParallelism else {}
    )


def _write(df: DataFrame, path: str, options: dict[str, str]) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
