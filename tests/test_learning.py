"""Test the models against held-out data and NumPy reference results, using the sample and edge-case datasets."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from doublebill import operators as ops
from doublebill import plans, scratch
from doublebill.learning import clustering
from doublebill.learning.neighbour_model import NeighbourModel, evaluate_gain_thresholds
from doublebill.learning.propensity import PropensityModel
from doublebill.learning.rating_model import RatingModel
from doublebill.plans import models, shared_sql
from doublebill.scratch import materialize_with_count
from doublebill.sources.store import Store
from doublebill.sources.tables import SCHEMAS, create_small_dataframe
from tests import support
from tests.support import (
    assert_rows_equal,
    count_viewers_per_movie,
    build_ratings,
    make_watches_df,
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


def run_query(data_dir, query):
    with support.connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def build_watch_matrix(baskets, users, min_support):
    movies = sorted(
        movie
        for movie, viewer_count in count_viewers_per_movie(baskets).items()
        if viewer_count >= min_support
    )
    return movies, np.array(
        [[movie in baskets[user] for movie in movies] for user in users], float
    )


def compute_roc_auc(scores, labels):
    negatives = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(
        negatives, scores[labels], "left"
    ) + np.searchsorted(negatives, scores[labels], "right")
    return doubled_ranks.mean() / 2 / len(negatives)


def assert_singular_vectors(rows, baskets, min_support):
    movies, matrix = build_watch_matrix(baskets, baskets, min_support)
    exact_values = np.linalg.svd(matrix, compute_uv=False)[:8]
    exact_values = exact_values[exact_values > 1e-6]
    rows = sorted(rows)
    assert [row[:2] for row in rows] == [
        (factor + 1, movie) for factor in range(len(exact_values)) for movie in movies
    ]
    values = np.array([row.singular_value for row in rows[:: len(movies)]])
    vectors = np.array([row.loading for row in rows]).reshape(len(exact_values), -1).T
    assert values == pytest.approx(exact_values, rel=1e-4)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(exact_values)), abs=1e-6)
    assert all(
        np.linalg.norm(matrix.T @ (matrix @ vectors) - vectors * values**2, axis=0)
        <= 1e-3 * values**2
    )


def test_learned_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, data_dir, tmp_path
):
    histories = run_query(
        data_dir,
        f"""WITH {shared_sql.VALID_RATINGS} SELECT user_id, list(movie_id ORDER BY place)
        FROM (SELECT user_id, movie_id, min(line_no) AS place FROM identified GROUP BY ALL) GROUP BY ALL""",
    )
    held_out = {user: movies[-1] for user, movies in histories if len(movies) > 1}
    training = {user: set(movies) - {held_out.get(user)} for user, movies in histories}
    viewer_counts = count_viewers_per_movie(training)
    popularity_ranking = sorted(
        viewer_counts, key=lambda movie: (-viewer_counts[movie], movie)
    )
    recommendations = defaultdict(dict)
    for user, rank, movie, score in sorted(
        plans.learned_recommendations(spark, data_dir, output=tmp_path).collect()
    ):
        assert (
            movie in viewer_counts
            and movie not in training[user]
            and score <= min(recommendations[user].values(), default=np.inf)
        )
        recommendations[user][movie] = score
        assert rank == len(recommendations[user])
    assert all(
        len(recommendations[user]) == min(10, len(popularity_ranking) - len(seen))
        for user, seen in training.items()
    )
    hits = sum(movie in recommendations[user] for user, movie in held_out.items())
    baseline_hits = sum(
        movie
        in [
            other
            for other in popularity_ranking[: 10 + len(training[user])]
            if other not in training[user]
        ][:10]
        for user, movie in held_out.items()
    )
    assert hits > baseline_hits
    store = Store(spark, tmp_path)
    assert_rows_equal(
        store.read(models.HIT_RATES).select("method", "hits"),
        [("model", hits), ("popular", baseline_hits)],
    )
    trials = store.read(models.TUNING).collect()
    assert [row.hits for row in trials if row.chosen] == [
        max(row.hits for row in trials)
    ]
    cold_start_df = NeighbourModel.load(store).recommend(
        make_watches_df(spark, {-1: [-999]}), 3
    )
    assert_rows_equal(
        cold_start_df.select("rank", "movie_id"), enumerate(popularity_ranking[:3], 1)
    )


def test_broadcast_model_matches_join_based_recommendations_without_window(
    spark, monkeypatch
):
    baskets = support.generate_random_baskets(seed=3, users=300, films=30, longest=6)
    store = Store(spark)
    with store.commit("fit"):
        model = NeighbourModel.fit(make_watches_df(spark, baskets), store, 0.01)
    watches_df = make_watches_df(
        spark, baskets | {10**6: [123], 10**7: count_viewers_per_movie(baskets)}
    )
    recommendations_df = model.recommend(watches_df, 4)
    assert model.links.rows and "Window" not in support.validate_physical_plan(
        recommendations_df
    )
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    assert_rows_equal(recommendations_df, model.recommend(watches_df, 4).collect())


def test_gain_threshold_hits_match_with_and_without_broadcast(spark, monkeypatch):
    ratings = build_ratings(
        support.generate_random_baskets(seed=3, users=300, films=30, longest=6)
    )
    holdout = ops.hold_out_last(
        create_small_dataframe(spark, ratings, SCHEMAS["ratings"])
    )
    hits = evaluate_gain_thresholds(holdout, [0.01, 0.1], 4)
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    assert all(hits.values()) and hits == evaluate_gain_thresholds(
        holdout, [0.01, 0.1], 4
    )


def test_predict_ratings_covers_test_set_and_reports_rmse(spark, data_dir, tmp_path):
    expected = run_query(
        data_dir,
        f"""WITH {shared_sql.CURRENT_RATINGS}, split AS (SELECT *, line_no % 5 = 0 AS test FROM current_ratings)
        SELECT user_id, movie_id, rating, coalesce(
          avg(rating) FILTER (NOT test) OVER (PARTITION BY movie_id), avg(rating) FILTER (NOT test) OVER ())
        FROM split QUALIFY test""",
    )
    result_df = plans.predict_ratings(spark, data_dir, output=tmp_path)
    assert_rows_equal(result_df.drop("prediction"), (row[:3] for row in expected))
    rows = result_df.collect()
    assert all(0.5 <= row.prediction <= 5 for row in rows)
    rmses = [
        float(np.sqrt(np.mean([(row[2] - row[3]) ** 2 for row in predictions])))
        for predictions in (rows, expected)
    ]
    store = Store(spark, tmp_path)
    assert_rows_equal(
        store.read(models.RATING_ERRORS), [(len(rows), *rmses)], tolerance=1e-6
    )
    assert_rows_equal(
        RatingModel.load(store).predict(result_df.drop("prediction")), rows
    )


def test_predict_ratings_beats_movie_mean_baseline_without_test_leakage(
    spark, tmp_path
):
    rng = random.Random(11)
    watches = [
        (user, movie) for user in range(150) for movie in rng.sample(range(30), 9)
    ]
    ratings = [
        (line_no, u, m, 1 + u % 4 / 2 + m % 3 / 2 + rng.choice([0, 0.5]), 1)
        for line_no, (u, m) in enumerate(watches)
    ]
    altered_ratings = [
        (line_no, user, movie, rating if line_no % 5 else 0.5, rated_at)
        for line_no, user, movie, rating, rated_at in ratings
    ]
    result_df = plans.predict_ratings(
        spark, write_tables(tmp_path / "a", ratings=ratings), output=tmp_path / "out"
    )
    metrics = Store(spark, tmp_path / "out").read(models.RATING_ERRORS).first()
    assert metrics.model_rmse < 0.7 * metrics.film_mean_rmse
    altered_result_df = plans.predict_ratings(
        spark, write_tables(tmp_path / "b", ratings=altered_ratings[::-1])
    )
    assert sorted(altered_result_df.drop("rating").collect()) == sorted(
        result_df.drop("rating").collect()
    )


def test_propensity_reports_metrics_and_has_no_target_leakage(
    spark, data_dir, baskets, tmp_path
):
    target = count_viewers_per_movie(baskets).most_common(1)[0][0]
    rows = sorted(plans.watch_propensity(spark, data_dir, output=tmp_path).collect())
    assert [row[:2] for row in rows] == [
        (user, target in baskets[user]) for user in sorted(baskets) if user % 5 == 0
    ]
    labels = np.array([row[1] for row in rows])
    probabilities = np.array([row[2] for row in rows])
    store = Store(spark, tmp_path)
    metrics = (
        len(rows),
        float(np.mean((probabilities - labels) ** 2)),
        float(compute_roc_auc(probabilities, labels)),
    )
    assert_rows_equal(store.read(models.PROPENSITY_ERRORS), [metrics], tolerance=1e-3)
    feature_movies = {
        movie for user, movies in baskets.items() if user % 5 for movie in movies
    } - {target}
    assert_rows_equal(
        PropensityModel.load(store).slots.table.select("movie_id"), zip(feature_movies)
    )
    with_target_df = make_watches_df(
        spark, {row.user_id: baskets[row.user_id] | {target} for row in rows}
    )
    assert_rows_equal(
        PropensityModel.load(store).predict(with_target_df),
        ((user, True, probability) for user, _, probability in rows),
    )


def test_propensity_predicts_in_session_with_observed_metrics(spark):
    watches_df = materialize_with_count(
        make_watches_df(spark, {1: [1, 2], 2: [1, 2], 3: [3]})
    ).table
    store = Store(spark)
    with store.commit("fit"):
        model = PropensityModel.fit(watches_df, 1, store)
    probabilities = {
        row.user_id: row.probability for row in model.predict(watches_df).collect()
    }
    assert probabilities[1] == probabilities[2] > probabilities[3]


def test_propensity_beats_base_rate_and_single_movie_baselines(spark):
    data_dir = support.data_folder("sf0.01")
    baskets = support.load_baskets(data_dir)
    target = count_viewers_per_movie(baskets).most_common(1)[0][0]
    users, labels, probabilities = map(
        np.array, zip(*plans.watch_propensity(spark, data_dir).collect())
    )
    base_rate = np.mean(
        [target in movies for user, movies in baskets.items() if user % 5]
    )
    assert np.mean((probabilities - labels) ** 2) < np.mean((base_rate - labels) ** 2)
    movies, features = build_watch_matrix(baskets, users, 20)
    baseline_aucs = [
        compute_roc_auc(feature, labels)
        for movie, feature in zip(movies, features.T)
        if movie != target
    ]
    assert compute_roc_auc(probabilities, labels) >= max(baseline_aucs) - 0.01


def test_viewer_segments_converge(spark, data_dir, baskets, tmp_path):
    users, segments, distances = map(
        np.array,
        zip(*plans.viewer_segments(spark, data_dir, output=tmp_path).collect()),
    )
    movies, vectors = build_watch_matrix(baskets, users, 100)
    assert sorted(users) == sorted(
        user for user, watched in baskets.items() if not watched.isdisjoint(movies)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(segments) == set(range(8))
    assert len(
        {(*vector, segment) for vector, segment in zip(vectors, segments)}
    ) == len(np.unique(vectors, axis=0))
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(users)), segments], abs=1e-9
    )
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.97
    assert distances.sum() <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    nonzero_indices = np.argwhere(centroids).tolist()
    expected = [
        (s, (segments == s).sum().item(), movies[m], centroids[s, m].item())
        for s, m in nonzero_indices
    ]
    assert_rows_equal(Store(spark, tmp_path).read(models.CENTROIDS), expected)


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_empty_clusters_are_filled_where_possible_when_k_means_collapses(
    spark, monkeypatch, kinds
):
    monkeypatch.setattr(
        clustering,
        "_assign",
        lambda vectors, *_: vectors.withColumn("segment", lit(0).cast("long")),
    )
    watches_df = make_watches_df(
        spark, {user: [0, user % kinds + 1] for user in range(12)}
    )
    assignments = clustering.segment_users(
        watches_df, ops.item_support(watches_df), 4
    ).members.collect()
    assert len({row.segment for row in assignments}) == kinds
    assert all(row.distance < 1e-9 for row in assignments)


def test_factors_are_the_leading_singular_vectors(spark, data_dir, baskets):
    assert_singular_vectors(
        plans.watch_matrix_factors(spark, data_dir).collect(), baskets, 100
    )


def test_factors_of_a_low_rank_matrix_with_equal_singular_values(spark, tmp_path):
    baskets = {user: range(user % 3 * 20, user % 3 * 20 + 20) for user in range(12)}
    factors_df = plans.watch_matrix_factors(
        spark, write_tables(tmp_path, ratings=build_ratings(baskets)), min_support=1
    )
    assert_singular_vectors(factors_df.collect(), baskets, 1)


def test_embeddings_separate_planted_clusters(spark, tmp_path):
    rng = random.Random(12)
    baskets = {
        user: [user % 4 * 100 + n for n in rng.sample(range(15), 5)] + [999, None]
        for user in range(800)
    }
    data_dir = write_tables(
        tmp_path,
        ratings=build_ratings(baskets | {None: [1, 101], -1: [2, 102, 2, 555]}),
    )
    rows = [
        row
        for row in plans.film_embeddings(spark, data_dir, k=4).collect()
        if row.movie_id < 500
    ]
    cluster_ids = np.array([row.movie_id // 100 for row in rows])
    vectors = np.array([row.vector for row in rows])
    assert vectors.shape == (60, 4)
    similarities = vectors @ vectors.T
    same_cluster = cluster_ids[:, None] == cluster_ids
    assert np.diag(similarities) == pytest.approx(1)
    assert (
        similarities[same_cluster].min() > 0.8 > 0.3 > similarities[~same_cluster].max()
    )


def test_embeddings_cover_all_cooccurring_movies_and_match_exact_factorization(spark):
    data_dir = support.data_folder("sf0.001")
    histories = run_query(
        data_dir,
        f"""WITH {shared_sql.TIMED_WATCHES}
        SELECT list(movie_id ORDER BY rated_at, movie_id) FROM watches GROUP BY user_id HAVING count(*) > 1""",
    )
    movies = sorted({movie for (watched,) in histories for movie in watched})
    cooccurrences = np.zeros((len(movies), len(movies)))
    for indices in (np.searchsorted(movies, watched) for (watched,) in histories):
        for offset in range(1, 6):
            cooccurrences[indices[:-offset], indices[offset:]] += 1
    cooccurrences = cooccurrences + cooccurrences.T
    expected_counts = (
        np.outer(cooccurrences.sum(axis=0), cooccurrences.sum(axis=0))
        / cooccurrences.sum()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.maximum(np.log((cooccurrences + 2) / (expected_counts + 2)), 0)
    )
    top_components = np.argsort(-np.abs(eigenvalues))[:24]
    exact = eigenvectors[:, top_components] * np.sqrt(
        np.abs(eigenvalues[top_components])
    )

    ids, vectors = zip(*sorted(plans.film_embeddings(spark, data_dir).collect()))
    assert list(ids) == movies
    nonzero = np.linalg.norm(exact, axis=1) > 1e-6
    exact, vectors = (
        exact[nonzero] / np.linalg.norm(exact[nonzero], axis=1, keepdims=True),
        np.array(vectors)[nonzero],
    )
    actual_neighbours, expected_neighbours = (
        np.argsort(-matrix @ matrix.T)[:, 1:11] for matrix in (vectors, exact)
    )
    assert (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(actual_neighbours, expected_neighbours)
            ]
        )
        >= 9.7
    )
