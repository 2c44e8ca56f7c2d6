"""Helpers shared by the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doublebill import files
from doublebill.sources.tables import SCHEMAS, create_small_dataframe

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so rounding errors do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    result_df: DataFrame, expected_rows: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame has exactly the expected rows, in any order, with floats within ``tolerance``."""
    actual = sort_rows(result_df.collect())
    expected = sort_rows(expected_rows)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]} / {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str, may_be_empty: bool = True
) -> None:
    """Assert that a DataFrame's schema and rows match the DuckDB result for ``query``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result_df.dtypes == [
            (name, _SPARK_TYPES[str(t)])
            for name, t in zip(expected.columns, expected.types)
        ]
        rows = expected.fetchall()
    assert rows or may_be_empty
    assert_rows_equal(result_df, rows)


def validate_physical_plan(df: DataFrame) -> str:
    """Return the physical plan after asserting it has no cross joins, nested loop joins or row-wise Python UDFs."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan, f"the plan has a {node}:\n{plan}"
    return plan


def make_watches_df(
    spark: SparkSession, baskets: Mapping[int, Iterable[int]]
) -> DataFrame:
    """Build a (user_id, movie_id) DataFrame from a mapping of users to their movies."""
    rows = ((user, movie) for user, movies in baskets.items() for movie in movies)
    return create_small_dataframe(spark, rows, "user_id long, movie_id long")


def build_ratings(baskets: Mapping[int, Iterable[int]]) -> list[tuple]:
    """Build a rating row for each movie in each basket, with timestamps one minute apart."""
    watches = [(user, movie) for user, movies in baskets.items() for movie in movies]
    return [
        (line_id, user, movie, 3.0, 60 * line_id)
        for line_id, (user, movie) in enumerate(watches, 1)
    ]


def generate_random_baskets(
    seed: int, users: int, films: int, longest: int
) -> dict[int, set[int]]:
    """Generate baskets of 1 to ``longest`` movies, with non-contiguous IDs that can be negative or exceed 32 bits."""
    rng = random.Random(seed)
    movie_ids = [(i - 2) * 3_000_000_001 for i in range(films)]
    return {
        7 * user - 20: set(rng.sample(movie_ids, rng.randint(1, longest)))
        for user in range(users)
    }


def load_baskets(data_dir: str) -> dict[int, set[int]]:
    """Load each user's set of movie IDs from the ratings table in ``data_dir``."""
    baskets = defaultdict(set)
    for row in (
        pq.read_table(f"{data_dir}/ratings.parquet", columns=["user_id", "movie_id"])
        .drop_null()
        .to_pylist()
    ):
        baskets[row["user_id"]].add(row["movie_id"])
    return dict(baskets)


def count_itemsets(baskets: Mapping[int, Iterable[int]], *sizes: int) -> Counter:
    """Count the support of every itemset of the given sizes by brute force, keyed by sorted tuple."""
    return Counter(
        itemset
        for movies in baskets.values()
        for n in sizes
        for itemset in combinations(sorted(movies), n)
    )


def count_viewers_per_movie(baskets: Mapping[int, Iterable[int]]) -> Counter:
    """Count the viewers of each movie."""
    return Counter(movie for movies in baskets.values() for movie in movies)


def jaccard_similarity(a: set, b: set) -> float:
    """Return the Jaccard similarity of two sets."""
    return len(a & b) / len(a | b)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def stop(*_arguments: object, **_settings: object) -> None:
    """Raise ``InterruptedError`` to simulate an application crash in the patched step."""
    raise InterruptedError("stopped by the test")


@contextmanager
def crash_before_commit(label: str) -> Iterator[None]:
    """Simulate a job crash after all tables of a commit are written but before its commit marker is created."""
    touch = files.touch
    marker = re.compile(rf"/_commits/\d+_{label}[-_]")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(
            files,
            "touch",
            lambda spark, path: stop() if marker.search(path) else touch(spark, path),
        )
        yield
