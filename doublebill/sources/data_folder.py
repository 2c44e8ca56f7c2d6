"""Read input tables from a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from doublebill import files
from doublebill.sources.csv_import import MOVIES, RATINGS, import_files
from doublebill.sources.prepared import BASKETS, read_prepared
from doublebill.sources.store import Store
from doublebill.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_CSV_LAYOUTS = {layout.table: layout for layout in (MOVIES, RATINGS)}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory.

    If it does not exist, ``movies`` and ``ratings`` fall back to the baskets that ``prepare_baskets_from_files`` stored
    in the directory, then to the valid lines of ``<data_dir>/<table_name>.csv``.
    """
    parquet_path = f"{data_dir}/{table_name}.parquet"
    csv_path = f"{data_dir}/{table_name}.csv"
    if table_name in _CSV_LAYOUTS and not files.exists(spark, parquet_path):
        if (store := Store(spark, data_dir)).paths(BASKETS.name):
            return read_prepared(store, table_name)
        if files.exists(spark, csv_path):
            accepted, quarantined = import_files(
                spark, csv_path, _CSV_LAYOUTS[table_name]
            )
            log.info("skipped %d broken lines of %s", quarantined.count(), csv_path)
            return accepted.drop("file_name")
    return spark.read.schema(SCHEMAS[table_name]).parquet(parquet_path)
