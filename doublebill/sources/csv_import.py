"""Parse numbered CSV lines into a typed table and quarantine invalid lines.

Each file's first line is its header, and columns are resolved by name. Every other line is validated independently and
gets the first ``status`` that applies: ``blank``, ``bad_shape`` (malformed quoting, or a field count that differs from
the header's), ``bad_id`` (an ID is missing or not an integer) or ``ok``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    min_by,
    transform,
    trim,
    when,
)

from doublebill import files
from doublebill.functions.csv_fields import (
    parse_decimal,
    parse_integer,
    parse_text,
    split_line,
    unquote,
)
from doublebill.scratch import lookup
from doublebill.sources.csv_files import read_lines, relative_name
from doublebill.sources.store import Store

_PARSERS = {"long": parse_integer, "double": parse_decimal, "string": parse_text}


class CsvField(NamedTuple):
    """A mapping from a CSV header name to a target column name and type."""

    heading: str
    name: str
    type: str
    required: bool = False


class CsvLayout(NamedTuple):
    """The schema of a CSV input and the name of its target table."""

    table: str
    fields: tuple[CsvField, ...]


MOVIES = CsvLayout(
    "movies",
    (
        CsvField("movieId", "movie_id", "long", required=True),
        CsvField("title", "title", "string"),
        CsvField("genres", "genres", "string"),
    ),
)
RATINGS = CsvLayout(
    "ratings",
    (
        CsvField("userId", "user_id", "long", required=True),
        CsvField("movieId", "movie_id", "long", required=True),
        CsvField("rating", "rating", "double"),
        CsvField("timestamp", "rated_at", "long"),
    ),
)


class ImportResult(NamedTuple):
    """Typed rows for valid lines, and raw text and status for invalid ones. Both include file name and line number."""

    accepted: DataFrame
    quarantined: DataFrame

    def statuses(self) -> DataFrame:
        """Return every line with its ``status`` and, for ``ok`` lines, its parsed values."""
        value_columns = self.accepted.drop("line_no", "file_name").columns
        accepted = self.accepted.select(
            "line_no", "file_name", lit("ok").alias("status"), *value_columns
        )
        return accepted.unionByName(
            self.quarantined.drop("raw_line"), allowMissingColumns=True
        )


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each non-header line into a ``status`` and typed values, which are null unless the status is ``ok``."""
    fields = col("fields")
    extracted = (
        lines.join(_parse_headers(lines, layout), "file_name")
        .filter(col("line_no") > col("header_line"))
        .withColumn("fields", split_line(col("raw_line")))
        .withColumns(
            {
                field.name: unquote(get(fields, col(f"{field.name}_at")))
                for field in layout.fields
            }
        )
    )
    typed = extracted.withColumns(
        {field.name: _PARSERS[field.type](col(field.name)) for field in layout.fields}
    )
    status = when(trim("raw_line") == "", "blank")
    status = status.when(
        ~coalesce(array_size(fields) == col("width"), lit(False)), "bad_shape"
    )
    for field in layout.fields:
        if field.required:
            status = status.when(col(field.name).isNull(), "bad_id")
    value_columns = (
        when(col("status") == "ok", col(field.name)).alias(field.name)
        for field in layout.fields
    )
    validated = typed.withColumn("status", status.otherwise("ok"))
    return validated.select(
        "line_no", "file_name", "raw_line", "status", *value_columns
    )


def import_lines(
    lines: DataFrame, layout: CsvLayout, store: Store, append: bool = False
) -> ImportResult:
    """Write accepted and quarantined rows to the store's open commit in one pass, and return them as stored."""
    is_valid = col("status") == "ok"
    classified = parse_lines(lines, layout).withColumns(
        {
            "raw_line": when(~is_valid, col("raw_line")),
            "outcome": when(is_valid, "accepted").otherwise("quarantined"),
        }
    )
    path = store.new_path(layout.table, "part" if append else "full")
    classified.write.partitionBy("outcome").parquet(path)
    return _read_import_result(store, layout, [path])


def import_files(
    spark: SparkSession, path: str, layout: CsvLayout, order_column: str | None = None
) -> ImportResult:
    """Import a file, directory or glob into scratch tables.

    Records are ordered by file name, then by line. Files written in parallel can instead provide sequence numbers in
    ``order_column``, which is then required like an ID and becomes ``line_no``. Quarantined lines report their file as
    ``<table>/<path relative to the input>``, regardless of the input's location.
    """
    if order_column:
        layout = layout._replace(
            fields=(
                *layout.fields,
                CsvField(order_column, "position", "long", required=True),
            )
        )
    store = Store(spark)
    with store.commit("import"):
        accepted, quarantined = import_lines(read_lines(spark, path), layout, store)
    if order_column:
        accepted = accepted.withColumn("line_no", col("position")).drop("position")
    file_name = concat(lit(f"{layout.table}/"), relative_name(spark, path, "file_name"))
    return ImportResult(accepted, quarantined.withColumn("file_name", file_name))


def read_imported(store: Store, layout: CsvLayout) -> ImportResult:
    """Read all accepted and quarantined rows imported into ``store`` for this layout."""
    return _read_import_result(store, layout, store.paths(layout.table))


def _parse_headers(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's header line number, field count and 0-based column indexes (-1 for a missing column)."""
    names = transform(split_line(min_by("raw_line", "line_no")), unquote)
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"), names.alias("names")
    )
    indexes = (
        (array_position("names", f.heading) - 1).cast("int").alias(f"{f.name}_at")
        for f in layout.fields
    )
    return lookup(
        headers.select(
            "file_name", "header_line", array_size("names").alias("width"), *indexes
        )
    )


def _read_import_result(
    store: Store, layout: CsvLayout, paths: list[str]
) -> ImportResult:
    def read_partition(outcome: str, columns_ddl: str) -> DataFrame:
        partition_dirs = (f"{path}/outcome={outcome}" for path in paths)
        reader = store.spark.read.schema(
            f"line_no long, file_name string, {columns_ddl}"
        )
        return reader.parquet(
            *(
                directory
                for directory in partition_dirs
                if files.exists(store.spark, directory)
            )
        )

    values_ddl = ", ".join(f"{field.name} {field.type}" for field in layout.fields)
    return ImportResult(
        read_partition("accepted", values_ddl),
        read_partition("quarantined", "raw_line string, status string"),
    )
