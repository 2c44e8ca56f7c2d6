import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from doublebill import operators as ops
from doublebill import plans
from doublebill.operators import closures, itemsets, patterns
from doublebill.sources.tables import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    count_itemsets,
    generate_random_baskets,
    build_ratings,
    make_watches_df,
    write_tables,
)

BASKETS = generate_random_baskets(seed=5, users=80, films=10, longest=7)


@pytest.fixture(
    params=[0, 60, patterns.TASK_ENTRIES], ids=["shuffled", "mixed", "in-task"]
)
def any_task_size(request, monkeypatch):
    monkeypatch.setattr(patterns, "TASK_ENTRIES", request.param)


def compute_top_k_itemsets(baskets, k, min_size):
    supports = count_itemsets(baskets, *range(min_size, 8))
    top_k = sorted(
        supports, key=lambda itemset: (-supports[itemset], len(itemset), itemset)
    )[:k]
    return [
        (list(itemset), supports[itemset], rank)
        for rank, itemset in enumerate(top_k, 1)
    ]


@pytest.mark.usefixtures("any_task_size")
def test_itemsets_match_brute_force(spark):
    expected = [
        (list(itemset), n)
        for itemset, n in count_itemsets(BASKETS, *range(1, 8)).items()
        if n >= 6
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert_rows_equal(
        ops.frequent_itemsets(make_watches_df(spark, BASKETS), 6), expected
    )


@pytest.mark.parametrize(
    "task_entries",
    [0, 100, closures.TASK_ENTRIES],
    ids=["shuffled", "mixed", "in-task"],
)
def test_closed_and_maximal_itemsets_match_brute_force(
    spark, monkeypatch, task_entries
):
    monkeypatch.setattr(closures, "TASK_ENTRIES", task_entries)
    baskets = {
        user: movies | {1} | ({2} if 0 in movies else set())
        for user, movies in BASKETS.items()
    }
    frequent = {
        frozenset(itemset): n
        for itemset, n in count_itemsets(baskets, *range(1, 10)).items()
        if n >= 9
    }
    superset_supports = {
        itemset: [n for other, n in frequent.items() if other > itemset]
        for itemset in frequent
    }
    expected = [
        (sorted(itemset), n, not superset_supports[itemset])
        for itemset, n in frequent.items()
        if n not in superset_supports[itemset]
    ]
    assert 20 < len(expected) < len(frequent) / 2
    assert_rows_equal(ops.closed_itemsets(make_watches_df(spark, baskets), 9), expected)


def test_identical_large_baskets_yield_one_closed_itemset(spark):
    closed_df = ops.closed_itemsets(
        make_watches_df(spark, dict.fromkeys(range(100), range(40))), 100
    )
    assert_rows_equal(closed_df, [(list(range(40)), 100, True)])


def test_itemsets_of_identical_baskets_are_balanced_across_partitions(spark):
    itemsets_df = ops.frequent_itemsets(
        make_watches_df(spark, dict.fromkeys(range(5), range(18))), 5
    )
    partition_sizes = [
        row["count"]
        for row in itemsets_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2**18 - 1
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.usefixtures("any_task_size")
def test_sequences_match_brute_force_with_tied_timestamps(spark):
    rng = random.Random(6)
    histories = {
        user: sorted((rng.randint(1, 4), movie) for movie in movies)
        for user, movies in BASKETS.items()
    }
    sequence_counts = Counter(
        tuple(movie for _, movie in subsequence)
        for history in histories.values()
        for length in range(1, 5)
        for subsequence in combinations(history, length)
        if all(a[0] < b[0] for a, b in pairwise(subsequence))
    )
    rows = [
        (user, rated_at, movie)
        for user, history in histories.items()
        for rated_at, movie in history
    ]
    watches_df = create_small_dataframe(
        spark, rows, "user_id long, rated_at long, movie_id long"
    )
    assert_rows_equal(
        ops.frequent_sequences(watches_df, 2),
        ((list(movies), n) for movies, n in sequence_counts.items() if n >= 2),
    )


@pytest.mark.parametrize(
    ("baskets", "k", "min_size"),
    [
        (BASKETS, 100, 3),
        (BASKETS, 5, 1),
        ({1: range(14), 2: [20, 21], 3: [20, 21]}, 30, 3),
        ({user: [1, 2, 3, 4, 5] for user in range(3)} | {9: [6, 7, 8]}, 100, 3),
    ],
    ids=["random", "single films", "all tied", "fewer than wanted"],
)
def test_top_itemsets_match_brute_force_as_search_width_grows(
    spark, monkeypatch, baskets, k, min_size
):
    monkeypatch.setattr(itemsets, "FIRST_WIDTH", 7)
    assert_rows_equal(
        ops.top_itemsets(make_watches_df(spark, baskets), k, min_size),
        compute_top_k_itemsets(baskets, k, min_size),
    )


@pytest.mark.usefixtures("any_task_size")
def test_top_itemsets_are_independent_of_task_size(spark):
    assert_rows_equal(
        ops.top_itemsets(make_watches_df(spark, BASKETS), 20, 2),
        compute_top_k_itemsets(BASKETS, 20, 2),
    )


def test_top_itemsets_job_ignores_duplicates_and_null_ids(spark, tmp_path):
    ratings = build_ratings(
        {None: range(5)}
        | {user: [*movies, None, *movies] for user, movies in BASKETS.items()}
    )
    expected = [
        (rank, ",".join(map(str, itemset)), len(itemset), n)
        for itemset, n, rank in compute_top_k_itemsets(BASKETS, 100, 3)
    ]
    assert_rows_equal(
        plans.top_itemsets(spark, write_tables(tmp_path, ratings=ratings)), expected
    )


def test_rule_improvement_is_checked_against_all_antecedent_subsets(spark):
    basket_counts = [
        ([1, 9], 40),
        ([1, 2], 2),
        ([1, 3], 2),
        ([2, 3], 2),
        ([1, 2, 3, 9], 3),
        ([1, 2, 3], 1),
    ]
    baskets = dict(
        enumerate(
            movies for movies, num_users in basket_counts for _ in range(num_users)
        )
    )
    rules = ops.itemset_rules(
        ops.frequent_itemsets(make_watches_df(spark, baskets), 1)
    ).collect()
    assert {tuple(r.antecedents): r.improves for r in rules if r.consequent == 9} == {
        (1,): True,
        (1, 2, 3): False,
    }


def test_relative_support_threshold_avoids_floating_point_error(spark):
    assert (
        ops.support_floor(
            make_watches_df(spark, dict.fromkeys(range(100), [1])), 0, 0.07
        )
        == 7
    )
