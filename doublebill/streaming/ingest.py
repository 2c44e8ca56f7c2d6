"""Streaming ingestion of ratings CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from doublebill.sources.csv_files import number_lines
from doublebill.sources.csv_import import RATINGS, import_lines
from doublebill.sources.store import Store, Table
from doublebill.streaming.runner import for_each_batch

LEDGER = Table("ledger", "file_name string, accepted long, rejected long, users long")
PROGRESS = Table("progress", "lines long")


def track_files(
    raw_lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each new file's valid rows to ``ratings``, quarantine the rest and record per-file counts in ``ledger``.

    ``raw_lines`` comes from :func:`~doublebill.sources.csv_files.read_text_splits`. Line numbers continue across
    micro-batches, so the typed table is a log in arrival order.
    """

    def ingest_batch(batch: DataFrame) -> None:
        line_offset = (store.read(PROGRESS).first() or [0])[0]
        lines = number_lines(batch).withColumn("line_no", col("line_no") + line_offset)
        validated = import_lines(lines, RATINGS, store, append=True).statuses()
        file_stats = validated.groupBy("file_name").agg(
            count_if(col("status") == "ok").alias("accepted"),
            count_if(col("status") != "ok").alias("rejected"),
            count_distinct("user_id").alias("users"),
        )
        store.accumulate(LEDGER, file_stats)
        store.replace(PROGRESS, lines.agg((count("*") + line_offset).alias("lines")))

    return for_each_batch(raw_lines, store, ingest_batch, interval)
