"""Compare approximate results with exact results on the sample tables and on edge-case data."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from doublebill import operators as ops
from doublebill import plans
from doublebill.functions.times import format_month, month_index
from doublebill.operators import neighbours
from doublebill.plans.shared_sql import TIMED_RATINGS
from doublebill.sources.tables import create_small_dataframe
from tests import support
from tests.support import (
    assert_rows_equal,
    count_viewers_per_movie,
    count_itemsets,
    build_ratings,
    jaccard_similarity,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request):
    return (
        support.data_folder("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("odd_dir")
    )


@pytest.fixture(scope="module")
def baskets(data_dir):
    return support.load_baskets(data_dir)


def assert_counts_are_close(result_df, exact):
    rows = result_df.collect()
    estimates = {tuple(row[:-1]): row[-1] for row in rows}
    assert len(rows) == len(exact)
    assert all(
        abs(estimates[key] - count) <= 0.15 * count + 3 for key, count in exact.items()
    )
    assert sum(
        abs(estimates[key] - count) <= 0.05 * count + 1 for key, count in exact.items()
    ) >= 0.95 * len(exact)


def assert_rules_are_close(result_df, baskets, min_item_support):
    viewer_counts = count_viewers_per_movie(baskets)
    estimates = {(a, b): estimate for a, b, estimate in result_df.collect()}
    assert estimates
    for pair, pair_count in count_itemsets(baskets, 2).items():
        item_support = min(viewer_counts[movie] for movie in pair) / len(baskets)
        for rule in (pair, pair[::-1]):
            confidence = pair_count / viewer_counts[rule[0]]
            if rule in estimates:
                assert item_support >= 0.8 * min_item_support
                assert (
                    max(0.7, confidence - 0.05) <= estimates[rule] <= confidence + 0.05
                )
            else:
                assert item_support < 1.2 * min_item_support or confidence < 0.75


def test_item_support(spark, data_dir, baskets):
    assert_counts_are_close(
        plans.approx_item_support(spark, data_dir), count_itemsets(baskets, 1)
    )


def test_later_batches_merge_into_stored_sketches(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "first", ratings=build_ratings(dict.fromkeys(range(6000), [1, 2]))
    )
    second_dir = write_tables(
        tmp_path / "second",
        ratings=build_ratings(dict.fromkeys(range(4000, 9000), [1, 3])),
    )
    for batch_dir in (first_dir, second_dir, second_dir):
        result_df = plans.approx_item_support(spark, batch_dir, str(tmp_path / "out"))
    assert_counts_are_close(result_df, {(1,): 9000, (2,): 6000, (3,): 5000})


def test_rolling_audience(spark, data_dir):
    query = f"""
    WITH {TIMED_RATINGS}, months AS (SELECT *, date_trunc('month', make_timestamp(rated_at * 1000000)) AS month FROM dated)
    SELECT movie_id, strftime(m.month, '%Y-%m'), count(DISTINCT user_id)
    FROM (SELECT DISTINCT movie_id, month FROM months) m JOIN months r USING (movie_id)
    WHERE r.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month GROUP BY ALL"""
    with support.connect_duckdb(data_dir) as connection:
        exact = {
            (movie, month): viewer_count
            for movie, month, viewer_count in connection.sql(query).fetchall()
        }
    assert_counts_are_close(plans.approx_rolling_audience(spark, data_dir), exact)


def test_months_use_utc_and_handle_extreme_timestamps(spark):
    labels = {
        1: "1970-01",
        1_577_836_799: "2019-12",
        1_577_836_800: "2020-01",
        2**63 - 1: "292277026596-12",
    }
    timestamps_df = create_small_dataframe(
        spark, ((timestamp,) for timestamp in labels), "time long"
    )
    assert_rows_equal(
        timestamps_df.select("time", format_month(month_index(col("time")))),
        labels.items(),
    )


def test_top_pairs(spark, data_dir, baskets):
    exact = count_itemsets(baskets, 2)
    num_users = len(baskets)
    estimates = {
        (a, b): estimate
        for a, b, estimate in plans.approx_top_pairs(spark, data_dir).collect()
    }
    assert {
        pair for pair, count in exact.items() if count >= num_users / 100
    } <= estimates.keys()
    assert all(
        exact[pair] >= num_users / 200
        and abs(exact[pair] - estimates[pair]) <= num_users / 400 + 1
        for pair in estimates
    )


def test_rules(spark, data_dir, baskets):
    assert_rules_are_close(plans.approx_rules(spark, data_dir), baskets, 0.01)


def test_rules_stay_within_error_bounds_when_sketches_are_inexact(spark):
    data_dir = support.data_folder("sf0.1")
    assert_rules_are_close(
        plans.approx_rules(spark, data_dir), support.load_baskets(data_dir), 0.01
    )


def test_sample_deterministically_keeps_full_baskets_for_ten_percent_of_users(
    spark, data_dir, baskets
):
    sample_df = plans.sample_viewers(spark, data_dir)
    sampled_users = {row.user_id for row in sample_df.collect()}
    assert_rows_equal(
        sample_df, ((user, movie) for user in sampled_users for movie in baskets[user])
    )
    assert abs(len(sampled_users) - len(baskets) / 10) <= 2 * math.sqrt(len(baskets))
    sampled_counts = count_viewers_per_movie(
        {user: baskets[user] for user in sampled_users}
    )
    assert all(
        abs(sampled_counts[movie] - n / 10) <= 2 * math.sqrt(n)
        for movie, n in count_viewers_per_movie(baskets).items()
        if n >= 100
    )
    user_subset = sorted(baskets, reverse=True)[::2]
    resampled_df = ops.sample_users(
        support.make_watches_df(spark, dict.fromkeys(user_subset, [1])), 0.1
    )
    assert {
        row.user_id for row in resampled_df.collect()
    } == sampled_users.intersection(user_subset)


def test_similar_movies(spark, data_dir, baskets):
    viewer_counts = count_viewers_per_movie(baskets)
    exact = {
        (a, b): pair_count / (viewer_counts[a] + viewer_counts[b] - pair_count)
        for (a, b), pair_count in count_itemsets(baskets, 2).items()
        if min(viewer_counts[a], viewer_counts[b]) >= 20
    }
    estimates = {
        (a, b): estimate
        for a, b, estimate in plans.approx_similar_films(spark, data_dir).collect()
    }
    similar_pairs = [pair for pair, similarity in exact.items() if similarity >= 0.4]
    assert (
        sum(pair in estimates for pair in similar_pairs)
        >= 0.95 * len(similar_pairs)
        > 0
    )
    assert all(
        0.3 <= estimate <= 1 and abs(estimate - exact[pair]) <= 0.1
        for pair, estimate in estimates.items()
    )


def test_nearest_viewer(spark, data_dir, baskets):
    active_baskets = {
        user: movies for user, movies in baskets.items() if len(movies) >= 10
    }
    max_similarity = defaultdict(float)
    for (a, movies_a), (b, movies_b) in combinations(active_baskets.items(), 2):
        if (
            len(movies_a & movies_b) >= 6
            and (similarity := jaccard_similarity(movies_a, movies_b)) >= 0.6
        ):
            max_similarity[a], max_similarity[b] = max(
                max_similarity[a], similarity
            ), max(max_similarity[b], similarity)
    rows = plans.approx_nearest_viewer(spark, data_dir).collect()
    actual = {row.user_id: row.jaccard for row in rows}
    assert len(actual) == len(rows)
    assert all(
        user != neighbor
        and 0.5
        <= similarity
        == jaccard_similarity(active_baskets[user], active_baskets[neighbor])
        for user, neighbor, similarity in rows
    )
    assert (
        sum(
            actual.get(user, 0) >= similarity - 0.1
            for user, similarity in max_similarity.items()
        )
        >= 0.95 * len(max_similarity)
        > 0
    )


def test_nearest_viewer_maintains_recall_on_larger_dataset(spark):
    data_dir = support.data_folder("sf0.1")
    active_baskets = {
        user: movies
        for user, movies in support.load_baskets(data_dir).items()
        if len(movies) >= 10
    }
    inverted_index, basket_sizes = defaultdict(list), np.array(
        [len(movies) for movies in active_baskets.values()]
    )
    for user_index, movies in enumerate(active_baskets.values()):
        for movie in movies:
            inverted_index[movie].append(user_index)
    inverted_index = {
        movie: np.array(user_indices) for movie, user_indices in inverted_index.items()
    }
    actual = {
        row.user_id: row.jaccard
        for row in plans.approx_nearest_viewer(spark, data_dir).collect()
    }
    hits = []
    for user_index, (user, movies) in enumerate(active_baskets.items()):
        if user_index % 4 == 0:
            overlaps = np.bincount(
                np.concatenate([inverted_index[movie] for movie in movies]),
                minlength=len(active_baskets),
            )
            overlaps[user_index] = 0
            if (
                max_similarity := (
                    overlaps / (basket_sizes + len(movies) - overlaps)
                ).max()
            ) >= 0.6:
                hits.append(actual.get(user, 0) >= max_similarity - 0.1)
    assert sum(hits) >= 0.95 * len(hits) > 100


def test_nearest_viewers_do_not_depend_on_partitions_or_batch_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_SIZE", 32)
    near_duplicates = {10_000 + user: {*range(40), 100 + user} for user in range(200)}
    watches_df = support.make_watches_df(
        spark,
        support.generate_random_baskets(seed=9, users=400, films=30, longest=16)
        | near_duplicates,
    )
    expected = ops.nearest_users(watches_df, 10, 0.5).collect()
    assert near_duplicates.keys() < {row.user_id for row in expected}
    conf_overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.shuffle.partitions": 11,
    }
    with support.settings(spark, conf_overrides):
        assert_rows_equal(
            ops.nearest_users(watches_df.repartition(5), 10, 0.5), expected
        )


def test_each_bucket_emits_only_best_match_per_history(spark):
    signatures = {
        1: [0, 0, 0, 0],
        2: [1, 0, 0, 0],
        3: [0, 0, 0, -(2**63)],
        4: [-1, -1, -1, 0],
    }
    sketches = {
        history_id: [*signature, 0, 12] for history_id, signature in signatures.items()
    }
    # A symmetric difference of 8 movies still allows a Jaccard similarity of 0.5; a difference of 10 does not.
    sketches |= {5: [0, 0, 0, 0, 2**8 - 1, 12], 6: [0, 0, 0, 0, 2**10 - 1, 12]}
    bucket_members = {-5: [1, 2, 3, 4], 6: [1], 7: [2, 3], 8: [1, 5], 9: [1, 6]}
    rows = [
        (bucket, history_id, sketches[history_id])
        for bucket, history_ids in bucket_members.items()
        for history_id in history_ids
    ]
    buckets_df = create_small_dataframe(
        spark, rows, "bucket long, history long, sketch array<long>"
    )
    expected = [(1, 2), (2, 1), (3, 1), (2, 3), (3, 2), (1, 5), (5, 1)]
    assert_rows_equal(
        neighbours._find_bucket_matches(buckets_df, len(rows), 0.5), expected
    )
