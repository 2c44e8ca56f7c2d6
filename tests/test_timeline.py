import random
from collections import Counter
from itertools import permutations

from doublebill import operators as ops
from doublebill.operators import timeline
from doublebill.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, validate_physical_plan

TIMESTAMPED_WATCH_SCHEMA = "user_id long, movie_id long, rated_at long"


def test_sessionization_uses_two_shuffles_without_materializing(spark, written_plans):
    rows = [
        (1, 7, 10),
        (1, 7, 10),
        (1, 5, 1810),
        (1, 7, 3610),
        (1, 7, 5411),
        (2, 5, 10),
    ]
    sessions_df = ops.sittings(
        ops.moments(create_small_dataframe(spark, rows, TIMESTAMPED_WATCH_SCHEMA))
    )
    assert (
        sessions_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert_rows_equal(
        sessions_df, [(1, 10, 3610, [5, 7]), (1, 5411, 5411, [7]), (2, 10, 10, [5])]
    )
    assert not written_plans and "Join" not in validate_physical_plan(sessions_df)


def test_followers_within_replicates_watches_only_for_long_histories(
    spark, monkeypatch
):
    rng = random.Random(2)
    rows = [
        (user_id, movie_id, rng.randint(1, 30))
        for user_id in range(12)
        for movie_id in range(user_id)
    ]
    pair_counts = Counter(
        (a[1], b[1])
        for a, b in permutations(rows, 2)
        if a[0] == b[0] and 1 <= b[2] - a[2] <= 10
    )
    watches_df = create_small_dataframe(spark, rows, TIMESTAMPED_WATCH_SCHEMA)
    expected = [(*pair, n) for pair, n in pair_counts.items()]
    followers_df = ops.followers_within(watches_df, 10, longest=12)
    assert_rows_equal(followers_df, expected)
    assert validate_physical_plan(followers_df).count("Generate") == 1
    monkeypatch.setattr(timeline, "CHUNK_SIZE", 1)
    assert_rows_equal(ops.followers_within(watches_df, 10), expected)
