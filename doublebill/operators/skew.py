"""A skew-resistant join that salts hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from doublebill.scratch import MaterializedTable, lookup

# Keys with more rows than this are split into salt buckets of roughly this size.
ROWS_PER_SALT = 250_000


def join_evenly(
    df: DataFrame, table: MaterializedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with few rows per ``key``. Supports inner, left, semi and anti joins.

    A small table is broadcast. Otherwise an extra scan of ``df`` finds the hot keys. Their rows are salted with a hash
    of all columns, and the matching rows of ``table`` are replicated for every salt value.
    """
    if table.is_small:
        return df.join(table.lookup, key, how)
    salt_counts = df.groupBy(key).agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
    hot_keys = lookup(salt_counts.filter(col("_salts") > 1))
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*df.columns), num_salts)
    )
    replicated = table.table.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
