import random
import statistics

import pytest
from pyspark.sql.functions import col, desc

from doublebill import operators as ops
from doublebill.operators import ranking
from doublebill.scratch import materialize_with_size
from doublebill.sources.tables import SCHEMAS, create_small_dataframe
from tests.support import assert_rows_equal, build_ratings

IDS = [-(2**63), 2**63 - 1, *range(300), *(10**12 + 7 * n for n in range(40))]


@pytest.fixture
def users(spark):
    return create_small_dataframe(
        spark, ((user,) for user in IDS), "user_id long"
    ).repartition(5)


def test_user_indices_are_contiguous_for_skewed_ids(users):
    assert_rows_equal(
        ops.index_users(users),
        ((user, index) for index, user in enumerate(sorted(IDS))),
    )


def test_user_indices_are_independent_of_materialized_table_size(users, either_plan):
    assert_rows_equal(
        ops.index_users(materialize_with_size(users)),
        ((user, index) for index, user in enumerate(sorted(IDS))),
    )


@pytest.mark.parametrize("n", [0, 5, 200, len(IDS), 10**10, None])
def test_first_n_is_correct_above_and_below_max_sorted_limit(users, monkeypatch, n):
    monkeypatch.setattr(ranking, "MAX_SORTED_LIMIT", 10)
    assert_rows_equal(
        ops.first_n(users, [desc("user_id")], n),
        ((user,) for user in sorted(IDS, reverse=True)[:n]),
    )


@pytest.mark.parametrize("n", [1, 3, 9])
def test_first_n_users_handles_skewed_rating_counts(spark, n):
    ratings = build_ratings(
        {50: range(700), 9: [1], 70: [None], 8: [2], 60: range(3000), 7: [1]}
    )
    result_df = ops.first_n_users(
        create_small_dataframe(spark, ratings, SCHEMAS["ratings"]), n
    )
    assert_rows_equal(
        result_df, [(50, 1), (9, 701), (8, 703), (60, 704), (7, 3704)][:n]
    )


@pytest.mark.parametrize("spread", [0, 9, 2**16, 2**40, 2**63 - 1])
def test_lower_median_is_exact_over_any_range(spark, spread):
    rng = random.Random(spread)
    groups = {
        size: [rng.randint(-spread, spread) for _ in range(size)]
        for size in (1, 2, 3, 10, 501)
    }
    df = create_small_dataframe(
        spark,
        ((size, v) for size, values in groups.items() for v in values),
        "size long, lag long",
    )
    expected = (
        (size, statistics.median_low(values)) for size, values in groups.items()
    )
    assert_rows_equal(ops.lower_median(df, ["size"], "lag"), expected)


def test_top_per_group_applies_partial_limit_before_shuffle(users, capsys):
    ops.top_per_group(
        users.withColumn("side", col("user_id") > 0), "side", ["user_id"], 3
    ).explain()
    assert "3, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("spread", [0, 40, 2**63 - 1])
def test_rows_at_ranks_match_full_sort(spark, either_plan, monkeypatch, spread):
    monkeypatch.setattr(ranking, "MAX_SORTED_LIMIT", 3)
    rng = random.Random(spread)
    line_numbers = [
        -spread,
        spread,
        *(rng.randint(-spread, spread) >> rng.choice([0, 58]) for _ in range(198)),
    ]
    rows = [(line_no, -user) for user, line_no in enumerate(line_numbers)]
    ranks = [0, 1, 77, 77, 78, 120, 199, 200, 10**12]
    table = materialize_with_size(
        create_small_dataframe(spark, rows, "line_no long, user_id long").repartition(3)
    )
    rows_by_rank = ranking.get_rows_at_ranks(table, ["line_no", "user_id"], ranks)
    assert rows_by_rank == {rank: sorted(rows)[rank] for rank in ranks if rank < 200}
