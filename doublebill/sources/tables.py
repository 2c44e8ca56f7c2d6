"""Input table schemas and a helper for creating small DataFrames from Python rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LINES = "line_no long, file_name string, raw_line string"

SCHEMAS = {
    "movies": "line_no long, movie_id long, title string, genres string",
    "ratings": "line_no long, user_id long, movie_id long, rating double, rated_at long",
    "movie_lines": _LINES,
    "rating_lines": _LINES,
    "rating_changes": (
        "change_id long, batch_no int, change_kind string, user_id long, movie_id long, rating double, changed_at long"
    ),
    "lineitem": "l_orderkey long, l_partkey long",
    "part": "p_partkey long, p_name string",
}


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job report, with size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
