"""Export results to fixed paths as plain Parquet, CSV or JSON Lines files that any tool can read losslessly.

    <output_dir>/<table>/         Parquet
    <output_dir>/<table>-csv/     UTF-8 CSV with a header and RFC 4180 quoting
    <output_dir>/<table>-json/    one JSON object per line

Each result is written to a staging directory and then moved into place, so partial output is never visible. Published
results are immutable: exporting an identical result is a no-op, and exporting a different one raises an error.
"""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from os import PathLike
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doublebill import files
from doublebill.sources.store import Table, has_same_rows

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "lineSep": "\n",
}
FORMATS = {"parquet": {}, "csv": _CSV_OPTIONS, "json": {"ignoreNullFields": False}}


class Export(NamedTuple):
    """A table to export in one of the supported ``FORMATS``."""

    table: Table
    file_format: str = "parquet"

    def path(self, output_dir: str | PathLike) -> str:
        """Return the export's path under ``output_dir``."""
        suffix = "" if self.file_format == "parquet" else f"-{self.file_format}"
        return f"{str(output_dir).rstrip('/')}/{self.table.name}{suffix}"

    def read(
        self, spark: SparkSession, output_dir: str | PathLike, mode: str = "FAILFAST"
    ) -> DataFrame:
        """Read the export with its declared schema. Malformed records raise an error under the default ``mode``."""
        reader = spark.read.schema(self.table.schema).format(self.file_format)
        return reader.options(mode=mode, **FORMATS[self.file_format]).load(
            self.path(output_dir)
        )

    def shape(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the export schema.

        CSV cannot distinguish empty strings from nulls, so both text formats write them as null.
        """
        df = df.to(StructType.fromDDL(self.table.schema))
        return df if self.file_format == "parquet" else df.replace("", None)


def export_results(
    spark: SparkSession, output_dir: str | PathLike, results: Mapping[Export, DataFrame]
) -> None:
    """Publish the results missing from ``output_dir``, after verifying that any existing ones match."""
    if unknown_formats := {export.file_format for export in results} - FORMATS.keys():
        raise ValueError(
            f"file_format must be one of {', '.join(FORMATS)}, got {unknown_formats.pop()!r}"
        )
    missing = []
    for export, df in results.items():
        if not files.exists(spark, export.path(output_dir)):
            missing.append(export)
        elif not has_same_rows(
            export.read(spark, output_dir, "PERMISSIVE"), export.shape(df)
        ):
            raise ValueError(
                f"{export.path(output_dir)} already holds a different result; choose another output folder"
            )
    if not missing:
        return
    with files.temporary_directory(spark, str(output_dir), "_writing") as staging_dir:

        def write_export(export: Export) -> None:
            writer = export.shape(results[export]).write.format(export.file_format)
            writer.options(**FORMATS[export.file_format]).save(export.path(staging_dir))

        # Write concurrently: reports are small, so sequential writes would leave most cores idle.
        with ThreadPoolExecutor(len(missing)) as pool:
            for future in [
                pool.submit(inheritable_thread_target(spark)(write_export), export)
                for export in missing
            ]:
                future.result()
        for export in missing:
            files.move(spark, export.path(staging_dir), export.path(output_dir))
