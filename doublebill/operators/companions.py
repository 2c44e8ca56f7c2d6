"""Exact top-k co-occurrences per movie, even when a few oversized baskets contain most of the catalogue.

Pairs are never generated for oversized baskets. Each movie gets a bitmask of the oversized baskets containing it, and
each shared bit adds one to a pair's support. Movies with the same bitmask have equal support with any movie that shares
no regular basket with them. Ties go to the smaller id, so only the smallest few ids per bitmask need to be candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
)

from doublebill.operators.pairs import CHUNK_SIZE, pair_counts
from doublebill.operators.ranking import top_per_group
from doublebill.operators.rules import RULE, both_directions
from doublebill.operators.watches import basket_sizes
from doublebill.scratch import (
    MaterializedTable,
    lookup,
    materialize,
    materialize_with_size,
    scaled_partition_settings,
)
from doublebill.settings import validate_arguments

# The largest MAX_GIANTS baskets above this size use bitmasks. Any others are counted in tiles like all long baskets.
GIANT_SIZE = CHUNK_SIZE
MAX_GIANTS = 10


@validate_arguments
def top_companions(watches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` consequents per antecedent by shared user count, with ``pair_support`` and ``rank``."""
    sizes = materialize(basket_sizes(watches))
    largest = sizes.orderBy(desc("basket_size"), "user_id").take(MAX_GIANTS + 1)
    oversized_ids = [
        user_id for user_id, size in largest[:MAX_GIANTS] if size > GIANT_SIZE
    ]
    max_regular_size = max(
        (size for _, size in largest[len(oversized_ids) :]), default=0
    )
    estimated_pairs = (
        sizes.filter(~col("user_id").isin(oversized_ids))
        .agg(F.sum(col("basket_size") ** 2))
        .first()[0]
        or 0
    )
    # Few pairs repeat in a large catalogue, so aggregation state scales with the number of generated pairs.
    num_movies = watches.agg(approx_count_distinct("movie_id")).first()[0]
    with scaled_partition_settings(
        watches.sparkSession, min(int(estimated_pairs), num_movies**2)
    ):
        return materialize(
            _rank_cooccurrences(watches, oversized_ids, max_regular_size, k)
        )


def _rank_cooccurrences(
    watches: DataFrame, oversized_ids: list[int], max_regular_size: int, k: int
) -> DataFrame:
    is_oversized = col("user_id").isin(oversized_ids)
    pairs = pair_counts(watches.filter(~is_oversized), longest=max_regular_size)
    if not oversized_ids:
        return _top_k_by_support(both_directions(pairs), "antecedent", k)

    bit = F.pow(lit(2), array_position(lit(oversized_ids), col("user_id")) - 1).cast(
        "int"
    )
    bitmasks = materialize_with_size(
        watches.filter(is_oversized).groupBy("movie_id").agg(bit_or(bit).alias("marks"))
    )
    for side in "ab":
        pairs = pairs.join(
            bitmasks.lookup.toDF(f"movie_{side}", f"marks_{side}"),
            f"movie_{side}",
            "left",
        )
    oversized_support = coalesce(
        bit_count(col("marks_a").bitwiseAND(col("marks_b"))), lit(0)
    )
    directed_pairs = both_directions(
        pairs.withColumn("pair_support", col("pair_support") + oversized_support)
    )
    candidates = _top_k_by_support(
        directed_pairs.select(*RULE, "pair_support"), "antecedent", k
    ).drop("rank")
    candidates = candidates.unionByName(
        _large_basket_candidates(bitmasks, len(oversized_ids), k)
    )
    return _top_k_by_support(
        candidates.groupBy(*RULE).agg(F.max("pair_support").alias("pair_support")),
        "antecedent",
        k,
    )


def _large_basket_candidates(
    bitmasks: MaterializedTable, num_oversized: int, k: int
) -> DataFrame:
    """Return each movie's top candidates from oversized baskets alone, taking ``k + 1`` to allow for the self-pair."""
    representatives = top_per_group(
        bitmasks.table, "marks", ["movie_id"], k + 1
    ).select(
        col("movie_id").alias("consequent"),
        col("marks").alias("own_marks"),
        explode(sequence(lit(1), lit(2**num_oversized - 1))).alias("marks"),
    )
    support = bit_count(col("marks").bitwiseAND(col("own_marks"))).cast("long")
    top_per_mask = lookup(
        _top_k_by_support(
            representatives.filter(support > 0).withColumn("pair_support", support),
            "marks",
            k + 1,
        )
    )
    candidates = bitmasks.table.withColumnRenamed("movie_id", "antecedent").join(
        top_per_mask, "marks"
    )
    return candidates.filter(col("antecedent") != col("consequent")).select(
        *RULE, "pair_support"
    )


def _top_k_by_support(df: DataFrame, group_col: str, k: int) -> DataFrame:
    return top_per_group(df, group_col, [desc("pair_support"), "consequent"], k)
