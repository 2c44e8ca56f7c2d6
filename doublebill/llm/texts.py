"""Helpers for building row keys and passing text columns to Python in size-bounded batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from doublebill.llm.arrays import portions

# Intermediate arrays use dozens of bytes per character, so Arrow batches are split into sub-batches of this size.
PORTION_BYTES = 1 << 19


def text_or_empty(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def build_row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null composite key that sorts by id and distinguishes different texts with the same id."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row_slice, texts)`` sub-batches of a non-null text array. Individual texts are never split."""
    for row_slice in portions(pc.binary_length(texts).to_numpy(), PORTION_BYTES):
        yield row_slice, texts[row_slice].to_pylist()
    # Python workers are reused across tasks, and their allocators would otherwise hold on to their peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    func: Callable[[list[str]], list], text: Column | str, result_type: str
) -> Column:
    """Apply ``func``, which returns one result per text, as an Arrow UDF. Nulls are passed as empty strings."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(batch), arrow_type) for _, batch in iter_text_batches(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_in_batches, spark_type)(text_or_empty(text))
