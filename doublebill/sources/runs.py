"""Versioned storage for the results of multiple mining runs.

    <results_dir>/runs/<run_no>/rules/       the run's rules, with movie titles
    <results_dir>/runs/<run_no>/settings/    one row with the mining parameters

Runs are numbered from 1, and the highest is current. Each run is written to a staging directory and published with a
single rename, so an interrupted run is never visible and no run modifies another's files.
"""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, split

from doublebill import files
from doublebill.scratch import lookup, scratch_path
from doublebill.sources.export import Export
from doublebill.sources.results import TITLED_RULES
from doublebill.sources.store import Table
from doublebill.sources.tables import create_small_dataframe

SETTINGS = Table(
    "settings",
    "min_support long, min_confidence double, num_movies long, num_users long",
)


class RunStore:
    """The mining runs in a results directory. Defaults to scratch storage that lasts until the application ends."""

    def __init__(self, spark: SparkSession, results_dir: str | PathLike | None = None):
        self.spark = spark
        self.folder = (
            str(results_dir).rstrip("/")
            if results_dir
            else scratch_path(spark, "results")
        )

    def numbers(self) -> list[int]:
        """Return the numbers of the completed runs, oldest first."""
        return sorted(
            int(name)
            for name in files.list_names(self.spark, f"{self.folder}/runs")
            if name.isdecimal()
        )

    def publish(self, rules: DataFrame, settings: Mapping[str, float | None]) -> int:
        """Publish a new run as the current one and return its number."""
        settings_df = create_small_dataframe(
            self.spark, [[settings[name] for name in SETTINGS.columns]], SETTINGS.schema
        )
        with files.temporary_directory(
            self.spark, f"{self.folder}/runs", "_writing"
        ) as staging_dir:
            for export, df in (
                (Export(TITLED_RULES), rules),
                (Export(SETTINGS), settings_df),
            ):
                export.shape(df).write.parquet(export.path(f"{staging_dir}/run"))
            run_no = max(self.numbers(), default=0) + 1
            files.move(self.spark, f"{staging_dir}/run", f"{self.folder}/runs/{run_no}")
        return run_no

    def rules(self, run_no: int | None = None) -> DataFrame:
        """Read a run's rules with movie titles. Defaults to the current run."""
        run_numbers = self.numbers()
        if not run_numbers or run_no not in (None, *run_numbers):
            raise ValueError(
                f"{self.folder} holds no finished run{'' if run_no is None else f' {run_no}'}"
            )
        return Export(TITLED_RULES).read(
            self.spark, f"{self.folder}/runs/{run_no or run_numbers[-1]}"
        )

    def ledger(self) -> DataFrame:
        """Return each completed run's ``run_no``, settings and ``is_current`` flag, including runs with no rules."""
        run_numbers = self.numbers()
        return self._stack(SETTINGS, run_numbers).withColumn(
            "is_current", col("run_no") == max(run_numbers, default=0)
        )

    def all_rules(self) -> DataFrame:
        """Return the rules of all runs, joined with the run metadata from :meth:`ledger`."""
        return self._stack(TITLED_RULES, self.numbers()).join(
            lookup(self.ledger()), "run_no"
        )

    def _stack(self, table: Table, run_numbers: list[int]) -> DataFrame:
        paths = (f"{self.folder}/runs/{number}/{table.name}" for number in run_numbers)
        run_no = (
            element_at(split("_metadata.file_path", "/"), -3)
            .cast("long")
            .alias("run_no")
        )
        return self.spark.read.schema(table.schema).parquet(*paths).select(run_no, "*")
