import random

import pytest

from doublebill import operators as ops
from doublebill import plans
from doublebill.operators import cohort
from doublebill.scratch import materialize_with_count
from doublebill.sources.results import WATCHES
from doublebill.sources.store import Store
from doublebill.sources.tables import SCHEMAS, create_small_dataframe
from tests.support import assert_rows_equal, write_tables

CATALOG_MOVIE_IDS = range(6)
MOVIES = [
    (movie_id, movie_id, f"Film {movie_id}", None) for movie_id in CATALOG_MOVIE_IDS
]


@pytest.fixture(scope="module")
def log():
    """Return ratings with line number gaps, null keys and unknown movies. One user has a third of the rows."""
    rng = random.Random(3)
    user_ids = (
        rng.choice([7, rng.randrange(60), rng.randrange(60) or None])
        for _ in range(900)
    )
    return [
        (i**2 - 50, user_id, rng.choice([*range(9), None]), 3.0, 1)
        for i, user_id in enumerate(user_ids)
    ]


@pytest.fixture(scope="module")
def inputs(spark, log):
    return create_small_dataframe(
        spark, MOVIES, SCHEMAS["movies"]
    ), create_small_dataframe(spark, log, SCHEMAS["ratings"])


@pytest.fixture(scope="module")
def log_dir(log, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("log"), movies=MOVIES, ratings=log)


def compute_expected_tiers(log, sizes):
    watches = [
        (user, movie)
        for _, user, movie, *_ in log
        if user is not None and movie in CATALOG_MOVIE_IDS
    ]
    first_users = list(dict.fromkeys(user for user, _ in watches))[: max(sizes)]
    tiers = {
        user: max(size for size in (0, *sizes) if size <= rank)
        for rank, user in enumerate(first_users)
    }
    return {(user, movie, tiers[user]) for user, movie in watches if user in tiers}


@pytest.mark.parametrize("rows_per_user", [1, 1000], ids=["long log", "short log"])
@pytest.mark.parametrize("sizes", [[20, 0, 3, 20], [1, 59, 400]])
def test_nested_cohorts_select_users_in_first_seen_order(
    inputs, log, either_plan, monkeypatch, rows_per_user, sizes
):
    monkeypatch.setattr(cohort, "ROWS_PER_USER", rows_per_user)
    assert_rows_equal(
        ops.load_nested_cohorts(*inputs, sizes).watches,
        compute_expected_tiers(log, sizes),
    )


@pytest.mark.parametrize("cap", [0, 59, 60, 10**12])
def test_user_limit_applies_only_below_total_user_count(inputs, log, cap):
    assert_rows_equal(
        ops.load_watches(*inputs, cap).watches,
        (row[:2] for row in compute_expected_tiers(log, [cap])),
    )


@pytest.mark.parametrize(
    ("rows_per_user", "cap"), [(1, 20), (1000, 20), (1000, 0), (1000, None)]
)
def test_stored_vectors_and_watches_match_cohort(
    spark, log, log_dir, tmp_path, either_plan, monkeypatch, rows_per_user, cap
):
    monkeypatch.setattr(cohort, "ROWS_PER_USER", rows_per_user)
    watches = {
        row[:2]
        for row in compute_expected_tiers(log, [len(log) if cap is None else cap])
    }
    users = sorted({user for user, _ in watches})
    expected_vectors = (
        ",".join(str(int((user, movie) in watches)) for movie in CATALOG_MOVIE_IDS)
        for user in users
    )
    vectors_df = plans.load_cohort_vectors(
        spark, log_dir, num_users=cap, output=str(tmp_path)
    )
    assert_rows_equal(vectors_df, zip(users, range(len(users)), expected_vectors))
    assert_rows_equal(Store(spark, tmp_path).read(WATCHES), watches)


def test_vectors_for_small_log_use_single_user_aggregation(
    spark, log_dir, written_plans
):
    plans.load_cohort_vectors(spark, log_dir, num_users=40)
    assert sum("Aggregate(keys=[user_id" in plan for plan in written_plans) == 1


def test_small_log_and_titles_are_each_materialized_once(inputs, written_plans):
    ops.load_nested_cohorts(*inputs, [5, 40])
    assert len(written_plans) == 2


@pytest.mark.parametrize("count", [0, 1000])
def test_materialize_counts_rows_during_write(spark, count):
    materialized = materialize_with_count(spark.range(count).repartition(4))
    assert materialized.counted == materialized.rows == count
