import random
from itertools import combinations

import pytest

from doublebill import operators as ops
from doublebill import plans
from doublebill.operators import pairs
from tests.support import (
    assert_rows_equal,
    build_ratings,
    jaccard_similarity,
    make_watches_df,
    write_tables,
)


@pytest.mark.parametrize("min_jaccard", [0.5, 0.9, 1.0])
def test_finds_all_near_duplicates_across_basket_sizes(spark, monkeypatch, min_jaccard):
    monkeypatch.setattr(pairs, "CHUNK_SIZE", 8)
    rng = random.Random(10)
    histories = [set(range(30)), set(range(27)), *[set(range(500, 520))] * 20]
    for size in (19, 20, 26, 27, 30, 53, 54, 60, 108, 120, 400):
        movies = rng.sample(range(-100, 900), size)
        for _ in range(8):
            extra = rng.sample(range(1000, 2000), rng.randint(0, size // 15))
            histories.append({*movies[rng.randint(0, size // 8) :], *extra})
    baskets = dict(zip(rng.sample(range(-50, 500), len(histories)), histories))
    expected = [
        (a, b, len(baskets[a] & baskets[b]), jaccard_similarity(baskets[a], baskets[b]))
        for a, b in combinations(
            sorted(user for user in baskets if len(baskets[user]) >= 20), 2
        )
        if jaccard_similarity(baskets[a], baskets[b]) >= min_jaccard
    ]
    assert_rows_equal(
        ops.near_copies(make_watches_df(spark, baskets), 20, min_jaccard), expected
    )


def test_near_duplicate_accounts_do_not_create_spurious_rules(spark, tmp_path):
    genuine = {user: [1, 2] for user in range(10)}
    near_duplicates = {100 + user: range(50 + user, 80 + user) for user in range(12)}
    data_dir = write_tables(tmp_path, ratings=build_ratings(genuine | near_duplicates))
    assert plans.confident_rules(spark, data_dir, min_support=10).count() > 400
    assert_rows_equal(
        plans.rules_without_copies(spark, data_dir, min_support=10),
        [(1, 2, 1.0, 10), (2, 1, 1.0, 10)],
    )


def test_dense_core_prunes_until_convergence(spark):
    core = {1: [1, 2], 2: [1, 2]}
    chain = {10 + movie: [movie, movie + 1] for movie in range(2, 7)}
    assert_rows_equal(
        ops.dense_core(make_watches_df(spark, core | chain), 2, 2),
        make_watches_df(spark, core).collect(),
    )
    assert ops.dense_core(make_watches_df(spark, chain), 2, 2).isEmpty()


def test_audience_cover_skips_redundant_movies_and_stops_early(spark):
    baskets = {1: [5, 6], 2: [5, 6], 3: [5, 6], 4: [9, 8], 5: [7]}
    assert_rows_equal(
        ops.audience_cover(make_watches_df(spark, baskets), 20),
        [(1, 5, 3, 3), (2, 7, 1, 4), (3, 8, 1, 5)],
    )
