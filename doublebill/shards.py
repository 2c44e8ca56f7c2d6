"""A co-partitioned join that attaches per-shard results to large rows without shuffling those rows.

The rows are stored as a table bucketed by *shard*, their input partition ID. Each task therefore writes one file with
no shuffle. Results computed later for a shard are shuffled to that shard's bucket.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from doublebill.scratch import MaterializedTable, default_partition_count, scratch_path

# Shards are hashed into buckets. This many buckets per shuffle partition keeps collisions rare.
BUCKETS_PER_PARTITION = 4
# Maximum mean build-side size per bucket for an in-memory hash join. Above it, use a sort-merge join, which can spill.
HASHED_BYTES = 32 << 20


@dataclass(frozen=True)
class Shards:
    """A bucketed scratch ``table`` with a ``shard`` ID and a 0-based ``serial`` row index within each shard."""

    table: DataFrame
    buckets: int

    def join(self, right: MaterializedTable) -> DataFrame:
        """Left-join a table with at most one row per ``shard``. Only the right side is broadcast or shuffled."""
        if right.is_small:
            return self.table.join(right.lookup, "shard", "left")
        strategy = (
            "shuffle_hash" if right.size <= HASHED_BYTES * self.buckets else "merge"
        )
        return self.table.join(
            right.table.repartition(self.buckets, "shard").hint(strategy),
            "shard",
            "left",
        )


def write_shards(df: DataFrame, sort_column: str) -> Shards:
    """Write each partition of ``df`` as a shard, sorted by ``sort_column``.

    ``serial`` is the row's index in its file, so it is stable across task retries. Spark only supports bucketing for
    catalog tables, so the table is registered in the current database under a unique name and dropped once loaded.
    """
    spark = df.sparkSession
    table_name = f"doublebill_shards_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(
        BUCKETS_PER_PARTITION * default_partition_count(spark), max_buckets
    )
    writer = (
        df.withColumn("shard", spark_partition_id())
        .write.bucketBy(num_buckets, "shard")
        .sortBy(sort_column)
    )
    writer.saveAsTable(
        table_name, "parquet", path=scratch_path(spark, "shards"), maxRecordsPerFile=0
    )
    try:
        return Shards(
            spark.table(table_name).withColumn("serial", col("_metadata.row_index")),
            num_buckets,
        )
    finally:
        spark.sql(f"DROP TABLE {table_name}")
