"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct
from xxhash import xxh64_intdigest

from doublebill.llm.hamming import BITS, find_spanning_edges
from doublebill.llm.texts import map_texts, build_row_key
from doublebill.operators.graph import connected_components
from doublebill.operators.skew import join_evenly
from doublebill.scratch import materialize, materialize_with_size

SEED = 42
# Number of shingles per batch when counting set bits. Small enough for the counts to fit in 16 bits.
SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Each shingle, including duplicates, is joined
    with spaces and hashed with XXH64. A bit is set if it is set in more than half of the hashes. A text shorter than
    one shingle is hashed as a single shingle, and one that is null or has no words gets 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        lambda texts: [_compute_fingerprint(text, shingle_words) for text in texts],
        text,
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its :func:`simhash` as ``fingerprint``, and its group's smallest id as ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a group.
    Fingerprints are deduplicated before the search; null and empty texts share the fingerprint 0.

    Duplicate rows are preserved. Rows with a null id are linked like any other row, and a group with only null ids has
    a null ``component_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    return grouped.select("key.id", "fingerprint", "leader.id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. If that row is duplicated, one copy is kept.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    key_counts = grouped.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize_with_size(
        key_counts.filter(~col("leads") | (col("count") > 1)).drop("count")
    )
    rows = docs.select(
        build_row_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )
    deduplicated = rows.join(duplicate_keys.lookup, "key", "left_anti")
    duplicate_leaders = duplicate_keys.table.filter("leads")
    if not duplicate_leaders.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(
                duplicate_keys.as_lookup(duplicate_leaders), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's canonical row as ``leader``."""
    rows = docs.select(
        build_row_key(id_col, text_col), simhash(text_col, shingle_words)
    )
    rows = materialize(rows.toDF("key", "fingerprint"))
    sort_key = struct(isnull("key.id").alias("unnamed"), "key")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("count")
        )
    )
    edges = find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    components = materialize_with_size(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    duplicate_fingerprints = materialize(
        fingerprints.join(components.lookup, "fingerprint", "left").filter(
            isnotnull("component") | (col("count") > 1)
        )
    )
    component_leaders = (
        duplicate_fingerprints.filter(isnotnull("component"))
        .groupBy("component")
        .agg(F.min("first").alias("eldest"))
    )
    leaders = join_evenly(
        duplicate_fingerprints,
        materialize_with_size(component_leaders),
        "component",
        "left",
    )
    leaders = materialize_with_size(
        leaders.select(
            "fingerprint", coalesce("eldest.key", "first.key").alias("leader")
        )
    )
    return join_evenly(rows, leaders, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "key")
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        batch = np.fromiter(hashes, "<u8", min(SHINGLE_BATCH_SIZE, n_shingles - start))
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
