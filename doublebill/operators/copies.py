"""Exact set-similarity join for near-duplicate watch histories (PartEnum; Arasu et al., 2006).

Two histories with high Jaccard similarity differ in only a few movies. Movies are hashed into enough groups that one
group must contain at most two differences, and each group into five parts, so the histories match exactly on three
parts of that group. Each combination of three parts is a signature. Only histories that share a signature are compared,
which avoids an all-pairs comparison. A signature spans many movies, so unlike a single movie it stays selective as the
number of users grows.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from doublebill.functions.measures import jaccard
from doublebill.operators.graph import connected_components
from doublebill.operators.pairs import bucket_mates
from doublebill.operators.skew import join_evenly
from doublebill.operators.watches import baskets
from doublebill.scratch import materialize, materialize_with_size, spread
from doublebill.settings import validate_arguments

DIFFERENCES_PER_GROUP = 2
PARTS_PER_GROUP = 5
COPIES_PER_SHARD = 128
# Tolerance on bounds derived from the threshold, so that floating-point error cannot drop a borderline pair.
_EPSILON = 1e-6


@validate_arguments
def long_baskets(watches: DataFrame, min_films: int) -> DataFrame:
    """Return the baskets of users with at least ``min_films`` movies."""
    return baskets(watches).filter(F.size("films") >= min_films)


@validate_arguments
def near_copies(watches: DataFrame, min_films: int, min_jaccard: float) -> DataFrame:
    """Return user pairs whose ``jaccard`` similarity is at least ``min_jaccard``, with their ``shared_films`` count.

    Both users must have at least ``min_films`` movies. Identical histories are deduplicated before the search and
    expanded back to users at the end, one shard of users per task.
    """
    histories, user_histories = _deduplicate_histories(watches, min_films)
    exact_matches = histories.filter(col("copies") > 1).select(
        "history", "history", F.size("films"), lit(1.0)
    )
    matches = _find_similar_histories(histories, min_jaccard).union(exact_matches)
    num_shards = ceil(col("copies") / COPIES_PER_SHARD)
    matches = materialize_with_size(
        matches.join(
            histories.select(col("history").alias("history_b"), "copies"), "history_b"
        )
    )
    left_users = join_evenly(
        user_histories.select("history", "user_id").toDF("history_a", "first"),
        matches,
        "history_a",
    )
    left_users = spread(left_users, "first").withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    )
    right_users = user_histories.select(
        "history", pmod(xxhash64("user_id"), num_shards), "user_id"
    )
    join_keys = ["history_b", "shard"]
    pairs = spread(left_users, *join_keys).join(
        right_users.toDF(*join_keys, "second"), join_keys
    )
    unique_pairs = pairs.filter(
        (col("history_a") != col("history_b")) | (col("first") < col("second"))
    )
    user_cols = least("first", "second").alias("user_a"), greatest(
        "first", "second"
    ).alias("user_b")
    return unique_pairs.select(*user_cols, "shared_films", "jaccard")


@validate_arguments
def copy_rings(watches: DataFrame, min_films: int, min_jaccard: float) -> DataFrame:
    """Cluster users with at least ``min_films`` movies into connected components of near-duplicate histories.

    ``ring`` is the smallest user id in the component. User pairs are never enumerated, so exact duplicates of a history
    add no cost to the search.
    """
    histories, user_histories = _deduplicate_histories(watches, min_films)
    components = connected_components(
        _find_similar_histories(histories, min_jaccard).select("history_a", "history_b")
    )
    cluster_id = coalesce("component", "history").alias("ring")
    return join_evenly(
        user_histories,
        materialize_with_size(components.toDF("history", "component")),
        "history",
        "left",
    ).select("user_id", cluster_id)


def _deduplicate_histories(
    watches: DataFrame, min_films: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct baskets with at least ``min_films`` movies, and the user-to-history mapping.

    ``history`` is the smallest id among the users with that basket, and ``copies`` is their count.
    """
    user_baskets = materialize(long_baskets(watches, min_films))
    histories = materialize(
        user_baskets.groupBy("films").agg(
            F.min("user_id").alias("history"), count("*").alias("copies")
        )
    )
    user_histories = join_evenly(
        user_baskets,
        materialize_with_size(histories.filter(col("copies") > 1)),
        "films",
        "left",
    ).drop("films")
    return histories, materialize(
        user_histories.withColumn("history", coalesce("history", "user_id")).fillna(
            1, "copies"
        )
    )


def _find_similar_histories(histories: DataFrame, min_jaccard: float) -> DataFrame:
    """Return pairs of distinct histories with Jaccard similarity of at least ``min_jaccard``."""
    collisions = bucket_mates(
        materialize(_build_signatures(histories, min_jaccard)),
        "signature",
        "history",
        carry="outline",
    )
    a, b = col("outline_a"), col("outline_b")
    # Each movie in the symmetric difference flips at most one parity bit, so this is a lower bound on Hamming distance.
    min_distance = greatest(
        bit_count(a["parity"].bitwiseXOR(b["parity"])), F.abs(a["size"] - b["size"])
    )
    filtered = collisions.filter(
        min_distance <= _max_differences(least(a["size"], b["size"]), min_jaccard)
    )
    candidates = filtered.select(
        col("first").alias("history_a"), col("second").alias("history_b")
    ).distinct()
    for side in "ab":
        history_movies = histories.select("history", "films").toDF(
            f"history_{side}", f"films_{side}"
        )
        candidates = candidates.join(history_movies, f"history_{side}")
    overlap = F.size(array_intersect("films_a", "films_b")).cast("long")
    similarity = jaccard(overlap, F.size("films_a"), F.size("films_b"))
    scored = candidates.select(
        "history_a",
        "history_b",
        overlap.alias("shared_films"),
        similarity.alias("jaccard"),
    )
    return scored.filter(col("jaccard") >= min_jaccard)


def _max_differences(size: Column, min_jaccard: float) -> Column:
    """Return the maximum Hamming distance between a history of this ``size`` and a match that is at least as long."""
    return floor(size * ((1 - min_jaccard) / min_jaccard) + _EPSILON)


def _build_signatures(histories: DataFrame, min_jaccard: float) -> DataFrame:
    """Build each history's signatures for its own group count and for that of any shorter history it could match."""

    def log2_num_groups(size: Column) -> Column:
        return ceil(
            log2(
                floor(_max_differences(size, min_jaccard) / (DIFFERENCES_PER_GROUP + 1))
                + 1
            )
        )

    size = F.size("codes")
    num_groups = col("groups")
    item_hash = col("code")
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    parity = aggregate(
        "codes",
        zero,
        lambda acc, x: acc.bitwiseXOR(call_function("shiftleft", one, F.hash(x))),
    )
    # Pad every history with one dummy hash per group, so that empty groups also produce signatures.
    padded = concat("codes", sequence(zero, num_groups - 1))
    digests = [
        bit_xor(when(pmod(item_hash, PARTS_PER_GROUP) == part, item_hash))
        for part in range(PARTS_PER_GROUP)
    ]
    subsets = combinations(digests, PARTS_PER_GROUP - DIFFERENCES_PER_GROUP)
    signatures = array(
        *(
            xxhash64(num_groups, "group", lit(i), *parts)
            for i, parts in enumerate(subsets)
        )
    )
    return (
        spread(histories, "history")
        .select(
            "history",
            transform("films", lambda movie_id: xxhash64(movie_id)).alias("codes"),
        )
        .withColumn("outline", struct(size.alias("size"), parity.alias("parity")))
        .withColumn(
            "doubled",
            explode(
                sequence(
                    log2_num_groups(ceil(size * min_jaccard - _EPSILON)),
                    log2_num_groups(size),
                )
            ),
        )
        .withColumn("groups", F.pow(lit(2), "doubled").cast("long"))
        .select("history", "outline", num_groups, explode(padded).alias("code"))
        .groupBy(
            "history", "outline", num_groups, pmod(item_hash, num_groups).alias("group")
        )
        .agg(signatures.alias("signatures"))
        .select("history", "outline", explode("signatures").alias("signature"))
    )
