"""Read raw CSV files as numbered lines with columns ``line_no``, ``file_name`` and ``raw_line``."""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, regexp_replace, xxhash64, zeroifnull
from pyspark.sql.streaming import DataStreamReader

from doublebill import files
from doublebill.operators.ranking import number_runs


def read_text_splits(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read each line under ``path`` with its file path and the start offset of its input split."""
    return reader.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("raw_line"),
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Number the unshuffled output of :func:`read_text_splits` from 1, across all files in file name order."""
    numbered = number_runs(raw_lines, ["file_name", "split"], "line_no")
    return numbered.select(
        (col("line_no") + 1).alias("line_no"), "file_name", "raw_line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as numbered lines. Numbering preserves line order across input splits."""
    return number_lines(read_text_splits(spark.read, path))


def relative_name(spark: SparkSession, path: str, file_name: Column | str) -> Column:
    """Return ``file_name`` relative to the base directory of ``path``, the file, directory or glob it was read from."""
    fs, base_path = files.resolve_hadoop_path(
        spark, re.sub(r"[^/]*[*?\[{].*", ".", path)
    )
    depth = fs.makeQualified(base_path).depth() - (not fs.isDirectory(base_path))
    return regexp_replace(
        file_name, f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/", ""
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files under ``path`` without opening them."""
    listing = spark.read.format("binaryFile").load(path)
    file_hash = xxhash64(
        relative_name(spark, path, "path"), "length", "modificationTime"
    )
    return listing.agg(F.hex(zeroifnull(bit_xor(file_hash)))).first()[0]
