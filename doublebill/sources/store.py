"""State store for a job's output folder: Parquet tables updated through atomic multi-table commits.

    <folder>/<table>/<commit>.full/      full table snapshot as of a commit
    <folder>/<table>/<commit>.part/      rows appended by a commit
    <folder>/<table>/<commit>.after<n>/  compaction of everything after the table's first n directories
    <folder>/_begun/<number>             empty start marker, written first
    <folder>/_commits/<commit>           empty commit marker, written last

Readers rely on the markers, so partial output from an interrupted job is never visible and a rerun simply writes again.
Files are never modified or deleted. A store supports one writer at a time, which lists the folder once and then tracks
its own commits in memory.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from doublebill import files
from doublebill.scratch import materialize, scratch_path, scratch_step

MAX_UNFOLDED_PARTS = 8
# Compaction skips a directory that is more than this many times the combined size of all newer ones.
MERGE_RATIO = 2
# Rows per Parquet page in sorted tables. A page is the smallest unit that a filtered read can skip.
PAGE_ROWS = 128


class Table(NamedTuple):
    """The name and schema of a stored table.

    For incrementally updated tables, ``fold`` reduces any consecutive range of deltas to their net effect. For tables
    looked up by key, ``order`` lists the sort columns, so that filters on the leading column skip most of the data.
    """

    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class Store:
    """Manages the tables in one output folder. Without a folder, tables last only as long as the Spark application."""

    def __init__(self, spark: SparkSession, folder: str | PathLike | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else scratch_path(spark, "store")
        )
        self._open_commit: str | None = None
        self._commits: list[str] | None = None
        self._labels: set[str] = set()
        self._entries: dict[str, list[str]] = {}
        self._lengths: dict[str, int] = {}

    def labels(self) -> list[str]:
        """Return the labels of completed commits, oldest first."""
        return [commit.split("_")[1] for commit in self._finished()]

    @contextmanager
    def commit(self, label: str) -> Iterator[None]:
        """Publish the block's writes to other readers atomically, and only if it exits without an error."""
        if not re.fullmatch(r"[A-Za-z0-9-]+", label):
            raise ValueError(
                f"a commit label is made of letters, digits and hyphens, got {label!r}"
            )
        if self._open_commit:
            raise RuntimeError("commits cannot be nested")
        commit_number = len(self._finished())
        if not self._has_begun(commit_number):
            files.touch(self.spark, f"{self.folder}/_begun/{commit_number}")
        self._open_commit = f"{commit_number:09d}_{label}_{uuid.uuid4().hex[:12]}"
        try:
            yield
            files.touch(self.spark, f"{self.folder}/_commits/{self._open_commit}")
            self._commits.append(self._open_commit)
            self._labels.add(label)
        finally:
            self._open_commit = None

    def once(self, label: str, func: Callable[..., object], *args: object) -> bool:
        """Run ``func`` inside a commit unless this label is already committed. Return whether it ran."""
        if self._finished() and label in self._labels:
            return False
        with self.commit(label), scratch_step(self.spark):
            func(*args)
        return True

    def new_path(self, table_name: str, kind: str = "full") -> str:
        """Register and return the open commit's output path for a ``full`` snapshot or a ``part``, in any format."""
        if not self._open_commit:
            raise RuntimeError("tables are written inside a commit")
        entry = f"{self._open_commit}.{kind}"
        if table_name in self._entries:
            self._entries[table_name] = _active_entries(
                [*self._entries[table_name], entry]
            )
        return f"{self.folder}/{table_name}/{entry}"

    def paths(self, table_name: str, as_of: str | None = None) -> list[str]:
        """Return a table's active directories, either now or just after the first commit labelled ``as_of``."""
        commits = self._finished()
        if not as_of and table_name not in self._entries:
            self._entries[table_name] = self._list(
                table_name, [*commits, self._open_commit]
            )
        entries = (
            self._list(table_name, commits[: self.labels().index(as_of) + 1])
            if as_of
            else self._entries[table_name]
        )
        return [f"{self.folder}/{table_name}/{entry}" for entry in entries]

    def superseded(self, name: str) -> list[str]:
        """Return the table directories that readers no longer use. A retention job may delete them between runs."""
        active_paths = set(self.paths(name))
        all_paths = (
            f"{self.folder}/{name}/{entry}"
            for entry in files.list_names(self.spark, f"{self.folder}/{name}")
        )
        return [path for path in all_paths if path not in active_paths]

    def read(
        self,
        table: Table,
        as_of: str | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read a table, returning no rows if it was never written. ``only`` filters keys before deltas are merged."""
        paths = self.paths(table.name, as_of)
        df = self._read(table, paths)
        if only:
            df = only(df).select(table.columns)
        return (
            table.fold(df)
            if table.fold and paths and not paths[-1].endswith(".full")
            else df
        )

    def length(self, table: Table) -> int:
        """Return the stored row count, before deltas are merged.

        Row counts for a sorted table's directories are collected on write. Other directories are counted lazily.
        """
        paths = self.paths(table.name)
        for path in set(paths) - self._lengths.keys():
            self._lengths[path] = self._read(table, [path]).count()
        return sum(self._lengths[path] for path in paths)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` as a full snapshot of the table, and return the rows as stored."""
        return self._write(table, df, "full")

    def refresh(self, table: Table, df: DataFrame) -> None:
        """Replace the table with ``df``, skipping the write if the rows are unchanged. ``df`` may be read twice."""
        if not (self.paths(table.name) and has_same_rows(self.read(table), df)):
            self.replace(table, df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, and return the appended rows as stored."""
        return self._write(table, df, "part")

    def accumulate(
        self, table: Table, changes: DataFrame, reused: bool = False
    ) -> DataFrame:
        """Append ``changes`` to a frequently read table and return them. If ``reused``, they are computed only once.

        Once the table has many directories, the newest are compacted with the changes. Much larger ones are skipped,
        so the bulk of the table is rewritten only after significant growth.
        """
        paths = self.paths(table.name)
        if len(paths) < MAX_UNFOLDED_PARTS:
            return self.append(table, changes)
        if reused:
            changes = materialize(changes)
        sizes = [files.get_directory_size(self.spark, path) for path in paths]
        start = len(paths) - 1
        while start and sizes[start - 1] <= MERGE_RATIO * sum(sizes[start:]):
            start -= 1
        merged_df = self._read(table, paths[start:]).union(
            changes.select(table.columns)
        )
        self._write(
            table,
            table.fold(merged_df) if table.fold else merged_df,
            f"after{start}" if start else "full",
        )
        return changes

    def movements(self, table: Table, since: str) -> DataFrame:
        """Return the net count deltas of a summed table since a commit. Only directories that differ are read."""
        previous_paths = set(self.paths(table.name, since))
        current_paths = set(self.paths(table.name))
        count_col = table.columns[-1]
        retractions_df = self._read(table, previous_paths - current_paths).withColumn(
            count_col, -col(count_col)
        )
        return sum_deltas(
            self._read(table, current_paths - previous_paths).union(retractions_df)
        )

    def _has_begun(self, commit_number: int) -> bool:
        return files.exists(self.spark, f"{self.folder}/_begun/{commit_number}")

    def _finished(self) -> list[str]:
        """Return completed commits. The cache is refreshed only if a commit began that this instance did not finish."""
        if not self._open_commit and (
            self._commits is None or self._has_begun(len(self._commits))
        ):
            self._commits = files.list_names(self.spark, f"{self.folder}/_commits")
            self._labels, self._entries = {
                commit.split("_")[1] for commit in self._commits
            }, {}
        return self._commits

    def _list(self, table_name: str, commits: Iterable[str | None]) -> list[str]:
        visible_commits = set(commits)
        entries = files.list_names(self.spark, f"{self.folder}/{table_name}")
        return _active_entries(
            entry for entry in entries if entry.partition(".")[0] in visible_commits
        )

    def _read(self, table: Table, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _write(self, table: Table, df: DataFrame, kind: str) -> DataFrame:
        df = df.to(StructType.fromDDL(table.schema))
        path = self.new_path(table.name, kind)
        if table.order:
            partitioned_df = (
                df if kind == "part" else df.repartitionByRange(*table.order)
            )
            observation = Observation()
            df = partitioned_df.sortWithinPartitions(*table.order).observe(
                observation, count("*").alias("rows")
            )
            df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)
            self._lengths[path] = observation.get["rows"]
        else:
            df.write.parquet(path)
        return self._read(table, [path])


def sum_deltas(changes: DataFrame) -> DataFrame:
    """Sum the last column grouped by all other columns, and drop groups that sum to zero."""
    *key_cols, count_col = changes.columns
    return (
        changes.groupBy(*key_cols)
        .agg(F.sum(count_col).alias(count_col))
        .filter(col(count_col) != 0)
    )


def has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows, including duplicates, on the columns of ``left_df``."""
    signed_df = left_df.withColumn("_copies", lit(1)).union(
        right_df.select(*left_df.columns, lit(-1))
    )
    return sum_deltas(signed_df).isEmpty()


def _active_entries(entries: Iterable[str]) -> list[str]:
    active = []
    for entry in entries:
        kind = entry.partition(".")[2]
        if kind != "part":
            del active[0 if kind == "full" else int(kind.removeprefix("after")) :]
        active.append(entry)
    return active
