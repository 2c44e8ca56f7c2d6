import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import col, pmod, spark_partition_id

from doublebill import operators as ops
from doublebill import scratch
from doublebill.operators import companions, pairs
from doublebill.sources.tables import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    count_viewers_per_movie,
    count_itemsets,
    generate_random_baskets,
    make_watches_df,
)

BASKETS = generate_random_baskets(seed=1, users=60, films=25, longest=20)


@pytest.fixture(params=[3, pairs.CHUNK_SIZE], ids=["tiled", "whole"])
def any_chunk_size(request, monkeypatch):
    monkeypatch.setattr(pairs, "CHUNK_SIZE", request.param)


@pytest.mark.usefixtures("any_chunk_size")
def test_pair_counts_match_brute_force(spark):
    assert_rows_equal(
        ops.pair_counts(make_watches_df(spark, BASKETS)),
        ((*pair, n) for pair, n in count_itemsets(BASKETS, 2).items()),
    )


@pytest.mark.usefixtures("any_chunk_size")
def test_basket_pairs_preserve_passthrough_values_and_respect_group_keys(spark):
    watches_df = make_watches_df(spark, BASKETS).withColumns(
        {"odd": pmod("movie_id", 2), "tag": col("movie_id") + 1}
    )
    expected = [
        (a % 2, user, a, b, a + 1, b + 1)
        for user, movies in BASKETS.items()
        for a, b in combinations(sorted(movies), 2)
        if a % 2 == b % 2
    ]
    assert_rows_equal(ops.basket_pairs(watches_df, ["odd"], carry="tag"), expected)


def test_pair_occurrences_can_be_colocated_in_one_partition(spark):
    watches_df = make_watches_df(spark, BASKETS).withColumn(
        "tag", col("movie_id") + col("user_id")
    )
    pairs_df = ops.basket_pairs(
        watches_df.join(ops.item_support(watches_df), "movie_id"),
        carry="tag",
        meet_at="support",
    )
    expected = [
        (u, a, b, a + u, b + u)
        for u, movies in BASKETS.items()
        for a, b in combinations(sorted(movies), 2)
    ]
    assert_rows_equal(pairs_df, expected)
    assert len(set(pairs_df.select(*ops.PAIR, spark_partition_id()).collect())) == len(
        count_itemsets(BASKETS, 2)
    )


def test_pairs_of_large_basket_are_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pairs, "CHUNK_SIZE", 20)
    pairs_df = ops.basket_pairs(make_watches_df(spark, {1: range(400)}))
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 399 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.usefixtures("any_chunk_size")
def test_pair_count_deltas_match_difference_of_full_counts(spark):
    new_baskets = generate_random_baskets(seed=2, users=70, films=25, longest=20)
    watch_deltas = [
        (user, movie, (movie in movies) - (movie in BASKETS.get(user, ())))
        for user, movies in new_baskets.items()
        for movie in movies.union(BASKETS.get(user, ()))
    ]
    expected_deltas = count_itemsets(new_baskets, 2)
    expected_deltas.subtract(count_itemsets(BASKETS, 2))
    deltas_df = ops.pair_count_changes(
        create_small_dataframe(
            spark, watch_deltas, "user_id long, movie_id long, shift int"
        )
    )
    assert_rows_equal(
        deltas_df, ((*pair, n) for pair, n in expected_deltas.items() if n)
    )


@pytest.mark.parametrize("least", [0.5, 64, 1000, 10**9])
def test_pairs_with_product_have_full_recall_and_only_near_threshold_false_positives(
    spark, least
):
    rng = random.Random(4)
    supports = {
        movie: rng.choice([1, 2, 7, 8, 8, 31, 32, 125, 500]) for movie in range(-5, 40)
    }
    candidates = ops.pairs_with_product(
        create_small_dataframe(spark, supports.items(), "movie_id long, support long"),
        least,
    ).collect()
    all_pairs = [(a, b, supports[a], supports[b]) for a, b in combinations(supports, 2)]
    expected = [row for row in all_pairs if row[2] * row[3] >= least]
    assert (
        sorted(row for row in candidates if row.support_a * row.support_b >= least)
        == expected
    )
    assert all(2 * row.support_a * row.support_b >= least for row in candidates)


def test_rules_match_brute_force_with_broadcast_disabled(
    spark, monkeypatch, without_auto_broadcast, capsys
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    viewer_counts = count_viewers_per_movie(BASKETS)
    expected = [
        (a, b, n / viewer_counts[a], n)
        for pair, n in count_itemsets(BASKETS, 2).items()
        for a, b in (pair, pair[::-1])
        if min(viewer_counts[a], viewer_counts[b]) >= 24 and n / viewer_counts[a] >= 0.6
    ]
    rules_df = ops.mine_pairs(make_watches_df(spark, BASKETS), 24).rules(0.6)
    assert expected
    assert_rows_equal(rules_df, expected)
    rules_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_frequent_pairs_match_mllib(spark):
    watches_df = make_watches_df(spark, BASKETS)
    itemsets = (
        FPGrowth(itemsCol="films", minSupport=0.25)
        .fit(ops.baskets(watches_df))
        .freqItemsets.collect()
    )
    expected = [
        (*sorted(itemset), count) for itemset, count in itemsets if len(itemset) == 2
    ]
    assert expected
    assert_rows_equal(
        ops.mine_pairs(watches_df, 15).pairs.filter(col("pair_support") >= 15), expected
    )


@pytest.mark.parametrize("max_giants", [0, 1, 4])
def test_top_companions_are_exact_without_expanding_oversized_baskets(
    spark, monkeypatch, max_giants
):
    monkeypatch.setattr(companions, "GIANT_SIZE", 10)
    monkeypatch.setattr(companions, "MAX_GIANTS", max_giants)
    rng = random.Random(14)
    baskets = {
        2**31 * user: rng.sample(range(90), 40 if user < 5 else 2) for user in range(70)
    }
    neighbours = defaultdict(list)
    for (a, b), pair_support in count_itemsets(baskets, 2).items():
        neighbours[a].append((-pair_support, b))
        neighbours[b].append((-pair_support, a))
    expected = [
        (movie, neighbour, -negated_support, rank)
        for movie, candidates in neighbours.items()
        for rank, (negated_support, neighbour) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert_rows_equal(ops.top_companions(make_watches_df(spark, baskets), 3), expected)
