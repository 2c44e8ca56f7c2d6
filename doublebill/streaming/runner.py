"""Start streaming queries with exactly-once semantics across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doublebill.scratch import default_partition_count
from doublebill.session import default_settings
from doublebill.sources.store import Store

# Use RocksDB because state never expires and would outgrow the heap. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_query(
    writer: DataStreamWriter, store: Store, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in the store's directory.

    The query triggers every ``interval``, such as ``"1 minute"``. Without one, it processes all available data and
    stops. A query copies the session config on start, so the temporary settings are reverted immediately afterwards.
    """
    writer = writer.option("checkpointLocation", f"{store.folder}/_stream")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(
        store.spark,
        STATE_SETTINGS
        | {"spark.sql.shuffle.partitions": default_partition_count(store.spark)},
    ):
        return writer.start()


def for_each_batch(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch in its own commit, skipping committed batches replayed on restart."""

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if not store.once(f"stream-{batch_id}", process_batch, batch):
            # Upstream stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    return start_query(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch_once),
        store,
        interval,
    )
