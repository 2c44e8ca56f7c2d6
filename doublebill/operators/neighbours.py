"""Approximate similarity search for users and films using MinHash."""

import random
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    left,
    lit,
    lpad,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from doublebill.functions.measures import jaccard
from doublebill.operators.catalogue import with_film_values
from doublebill.operators.cohort import restrict_to_items
from doublebill.operators.copies import long_baskets
from doublebill.operators.pairs import PAIR, item_support, pair_counts
from doublebill.operators.rules import frequent_items
from doublebill.operators.skew import join_evenly
from doublebill.operators.watches import distinct_watches, identified
from doublebill.scratch import lookup, materialize, materialize_with_size, spread
from doublebill.settings import validate_arguments

# A bucket with more than about this many histories is split by extending its key prefix by one digit.
BUCKET_SIZE = 256
# Bucket sizes are estimated by sampling one in this many histories.
SAMPLE_STEP = 16
# Number of hexadecimal MinHash digits in an LSH key.
KEY_DIGITS = 16
# Number of LSH trees when all histories fit in one bucket. Each doubling of the history count adds two.
BASE_TREES = 10
# A sketch has one bit from each of this many MinHash values, which estimates similarity to within about 0.05.
SKETCH_BITS = 256
SKETCH_MARGIN = 0.15
# Buckets are passed to NumPy in batches of about this many rows.
BUNDLE_ROWS = 20_000

# Number of bins for one permutation hashing. Gives a similarity estimate with a standard error of at most 0.022.
BINS = 512


@validate_arguments
def nearest_users(
    watches: DataFrame, min_films: int, min_jaccard: float, extra_trees: int = 0
) -> DataFrame:
    """Find the approximate nearest ``neighbour_id`` and exact ``jaccard`` for each user with at least ``min_films`` films.

    Users with identical watch histories are each other's neighbours. Distinct histories are encoded as MinHash keys and
    bucketed by key prefix. This forms one tree of an LSH forest (Bawa et al., 2005); ``extra_trees`` improves recall.
    All histories in a bucket are compared using compact sketches, and the task emits only the best match for each. The
    match's full history is then joined in, unless an exact bound rules it out. The result depends only on the watches,
    not on how they are partitioned.
    """
    baskets = materialize(long_baskets(watches, min_films))
    user_id_bounds = F.min("user_id").alias("history"), F.max("user_id").alias(
        "last_owner"
    )
    histories = materialize(baskets.groupBy("films").agg(*user_id_bounds))
    history_id = col("history")
    has_duplicates = col("history") < col("last_owner")
    duplicate_user_id = when(col("user_id") == history_id, col("last_owner")).otherwise(
        history_id
    )
    exact_matches = join_evenly(
        baskets, materialize_with_size(histories.filter(has_duplicates)), "films"
    ).select("user_id", duplicate_user_id, lit(1.0))

    num_histories = histories.count()
    num_trees = (
        BASE_TREES + 2 * (num_histories // BUCKET_SIZE).bit_length() + extra_trees
    )
    signatures = spread(histories, history_id).select(
        history_id, _minhash_signature(num_trees).alias("signature")
    )
    buckets = _assign_buckets(
        materialize(signatures, compression="zstd").select(history_id, "signature.*")
    )
    matches = spread(
        _find_bucket_matches(buckets, num_histories * num_trees, min_jaccard),
        "user_id",
        load=num_histories * num_trees,
    ).distinct()
    matches = matches.join(
        histories.filter(~has_duplicates)
        .select(history_id, "films")
        .toDF("user_id", "own"),
        "user_id",
    )
    neighbour_histories = histories.select(history_id, "films").toDF(
        "neighbour_id", "theirs"
    )
    candidates = spread(matches, "neighbour_id", load=num_histories * num_trees).join(
        neighbour_histories, "neighbour_id"
    )
    similarity = jaccard(
        size(array_intersect("own", "theirs")), size("own"), size("theirs")
    )
    similar_pairs = candidates.withColumn("jaccard", similarity).filter(
        col("jaccard") >= min_jaccard
    )
    nearest_id = min_by("neighbour_id", struct(-col("jaccard"), "neighbour_id"))
    return (
        similar_pairs.groupBy("user_id")
        .agg(nearest_id.alias("neighbour_id"), F.max("jaccard").alias("jaccard"))
        .union(exact_matches)
    )


def _minhash_signature(num_trees: int) -> Column:
    """Compute the ``sketch`` and LSH ``keys`` of a row's ``films``.

    Each tree's key is a random sample of the MinHash values used for the sketch. The sketch ends with two extra words:
    a parity word, in which each film flips one bit, and the number of films.
    """
    rng = random.Random(0)
    multipliers = np.array(
        [rng.getrandbits(64) | 1 for _ in range(SKETCH_BITS)], np.uint64
    )
    key_indices = np.array(
        [rng.sample(range(SKETCH_BITS), KEY_DIGITS) for _ in range(num_trees)]
    )

    def compute_signatures(baskets: pa.Array) -> pa.Array:
        hashes = baskets.flatten().to_numpy().view(np.uint64)
        sizes = baskets.value_lengths().to_numpy()
        minhashes = [
            np.minimum.reduceat(hashes * multiplier, np.cumsum(sizes) - sizes)
            for multiplier in multipliers
        ]
        digits = (np.stack(minhashes, axis=1) >> 24 & 15).astype(np.uint8)
        parities = np.bitwise_xor.reduceat(
            1 << (hashes >> 58), np.cumsum(sizes) - sizes
        ).view(np.int64)
        sketches = np.column_stack(
            [np.packbits(digits & 1, axis=1).view(np.int64), parities, sizes]
        )
        keys = np.frombuffer(b"0123456789abcdef", np.uint8)[
            digits[:, key_indices].ravel()
        ].view(f"S{KEY_DIGITS}")
        row_offsets = np.arange(len(baskets) + 1)
        columns = (
            pa.ListArray.from_arrays(row_offsets * sketches.shape[1], sketches.ravel()),
            pa.ListArray.from_arrays(
                row_offsets * num_trees, pa.array(keys).cast(pa.string())
            ),
        )
        return pa.StructArray.from_arrays(columns, ["sketch", "keys"])

    film_hashes = transform("films", lambda film: xxhash64(film))
    return arrow_udf(compute_signatures, "sketch array<long>, keys array<string>")(
        film_hashes
    )


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    """Assign each history a ``bucket`` per tree, using the shortest key prefix whose bucket is not oversized.

    Keys are salted with a hash of the history id, so even a cluster of near-duplicates can be split to the target size.
    """
    history_hash = xxhash64("history")
    length = col("length")
    keyed = signatures.select(
        "history", "sketch", posexplode("keys").alias("tree", "key")
    )
    keyed = keyed.withColumn("key", concat("key", lpad(F.hex(history_hash), 16, "0")))

    def hash_prefix(num_digits: Column) -> Column:
        return xxhash64("tree", num_digits, left("key", num_digits))

    def explode_prefixes(df: DataFrame, min_length: int, max_length: int) -> DataFrame:
        exploded = df.withColumn(
            "length", explode(sequence(lit(min_length), lit(max_length)))
        )
        return exploded.withColumns(
            {"bucket": hash_prefix(length), "parent": hash_prefix(length - 1)}
        )

    # Long prefixes are nearly all unique, so count them only under a shorter prefix whose bucket is oversized.
    sample = keyed.filter(pmod(history_hash, SAMPLE_STEP) == 0)
    remaining, levels, depth = sample, [], 0
    for max_length in (KEY_DIGITS // 4, KEY_DIGITS // 2, 2 * KEY_DIGITS):
        bucket_sizes = (
            explode_prefixes(remaining, depth, max_length)
            .groupBy("bucket", length)
            .count()
        )
        level = materialize_with_size(
            bucket_sizes.filter(col("count") * SAMPLE_STEP > BUCKET_SIZE).drop("count")
        )
        levels.append(level.table.select("bucket"))
        depth = level.table.agg(F.max(length + 1)).first()[0] or depth
        if depth <= max_length:
            break
        remaining = sample.withColumn("bucket", hash_prefix(lit(max_length))).join(
            level.lookup, "bucket", "left_semi"
        )
    oversized_buckets = lookup(reduce(DataFrame.union, levels))
    return (
        explode_prefixes(keyed, 0, depth)
        .join(
            oversized_buckets.select(
                col("bucket").alias("parent"), lit(True).alias("split")
            ),
            "parent",
            "left",
        )
        .filter((length == 0) | col("split"))
        .join(oversized_buckets, "bucket", "left_anti")
        .select("bucket", "history", "sketch")
    )


def _find_bucket_matches(
    buckets: DataFrame, num_rows: int, min_jaccard: float
) -> DataFrame:
    """Return each history's nearest match per bucket by sketch Hamming distance, if it may reach ``min_jaccard``."""
    word_cols = [f"word_{index}" for index in range(SKETCH_BITS // 64)]

    def match_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("bucket", "ascending"), ("history", "ascending")])
        bucket_ids = batch["bucket"].to_numpy()
        history_ids = batch["history"].to_numpy()
        sketches = np.stack([batch[name].to_numpy() for name in word_cols]).view(
            np.uint64
        )
        nearest = np.arange(len(history_ids))
        min_distances = np.zeros(len(history_ids), np.int32)
        for start, end in pairwise(
            [
                0,
                *(np.flatnonzero(bucket_ids[1:] != bucket_ids[:-1]) + 1).tolist(),
                len(bucket_ids),
            ]
        ):
            if end - start > 1:
                members = sketches[:, start:end]
                distances = np.bitwise_count(
                    members[:, :, None] ^ members[:, None]
                ).sum(axis=0, dtype=np.uint16)
                np.fill_diagonal(distances, SKETCH_BITS + 1)
                nearest[start:end], min_distances[start:end] = start + distances.argmin(
                    axis=1
                ), distances.min(axis=1)
        is_similar = (history_ids[nearest] != history_ids) & (
            1 - 2 * min_distances / SKETCH_BITS >= min_jaccard - SKETCH_MARGIN
        )
        # Each film in only one history flips one parity bit, giving a lower bound on the symmetric difference size.
        parities = batch["parity"].to_numpy().view(np.uint64)
        sizes = batch["size"].to_numpy()
        min_difference = np.maximum(
            np.bitwise_count(parities ^ parities[nearest]),
            np.abs(sizes - sizes[nearest]),
        )
        passes_bound = (sizes + sizes[nearest] - min_difference) / (
            sizes + sizes[nearest] + min_difference
        ) >= min_jaccard
        return pa.table(
            {"user_id": history_ids, "neighbour_id": history_ids[nearest]}
        ).filter(is_similar & passes_bound)

    columns = (
        col("sketch")[index].alias(name)
        for index, name in enumerate([*word_cols, "parity", "size"])
    )
    batched = buckets.select(
        pmod("bucket", num_rows // BUNDLE_ROWS + 1).alias("bundle"),
        "bucket",
        "history",
        *columns,
    )
    batches = spread(batched, "bundle", load=num_rows).groupBy("bundle")
    return batches.applyInArrow(match_batch, "user_id long, neighbour_id long")


@validate_arguments
def similar_audiences(
    ratings: DataFrame, min_support: int, min_jaccard: float
) -> DataFrame:
    """Return pairs of films with at least ``min_support`` viewers each whose ``jaccard_estimate`` meets the threshold.

    Users are hashed into bins, and each film keeps only the viewer with the smallest hash per bin. In a bin that is
    non-empty for either of two films, the probability that both keep the same viewer equals their Jaccard similarity
    (one permutation hashing; Li et al., 2012). The ratings are only scanned; the data that is shuffled and paired does
    not grow with the number of users.
    """
    user_hash = xxhash64("user_id")
    binned = identified(ratings).groupBy(
        "movie_id", pmod(user_hash, BINS).cast("int").alias("bin")
    )
    sketches = materialize(binned.agg(min_by("user_id", user_hash).alias("user_id")))
    film_bins = materialize(
        sketches.groupBy("movie_id").agg(
            collect_list("bin").alias("bins"), count("*").alias("size")
        )
    )

    # The number of non-empty bins is a lower bound on support, so only films with few bins need an exact count.
    has_enough_bins = col("size") >= min_support
    ratings_to_count = restrict_to_items(
        ratings, lookup(film_bins.filter(~has_enough_bins).select("movie_id"))
    )
    confirmed_films = restrict_to_items(
        film_bins,
        frequent_items(item_support(distinct_watches(ratings_to_count)), min_support),
    )
    films = materialize_with_size(
        film_bins.filter(has_enough_bins).union(confirmed_films).drop("bins")
    )

    match_counts = pair_counts(
        restrict_to_items(sketches, films.lookup), longest=films.rows
    )
    match_counts = with_film_values(
        match_counts, films.lookup, "size", size_a="movie_a", size_b="movie_b"
    )
    candidates = materialize(
        match_counts.filter(
            col("pair_support") / greatest("size_a", "size_b") >= min_jaccard
        )
    )
    candidates = with_film_values(
        candidates, film_bins, "bins", bins_a="movie_a", bins_b="movie_b"
    )
    estimate = col("pair_support") / size(array_union("bins_a", "bins_b"))
    return candidates.select(*PAIR, estimate.alias("jaccard_estimate")).filter(
        col("jaccard_estimate") >= min_jaccard
    )
