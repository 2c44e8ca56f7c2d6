"""Synthetic text and edge-case DataFrames for testing the corpus operators."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doublebill.sources.tables import create_small_dataframe
from tests.support import data_folder

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    "key",
    "row",
    "id",
    "count",
    "score",
    "spans",
    "fingerprint",
    "lines",
    "removed",
    "rank",
    "token",
    "a.b",
]
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random pseudo-words separated by single spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's own, and coalesce to at most three partitions."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS)
    ).coalesce(3)


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any ``extra_schema`` columns and the clashing columns."""
    return with_clashing_columns(
        create_small_dataframe(spark, rows, f"doc_id long, text string{extra_schema}")
    )


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    """Write the tables to ``data_dir`` as Parquet using the sample tables' schemas, and return its path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = pq.read_schema(f"{data_folder('sf0.001')}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def is_held_out(doc_id: int, folds: int = 5, fold: int = 0) -> bool:
    """Return whether a document belongs to the given fold."""
    return zlib.crc32(str(doc_id).encode()) % folds == fold
