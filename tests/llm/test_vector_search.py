import math

import numpy as np
import pytest

from doublebill.llm import jobs
from doublebill.llm.bit_codes import Quantizer
from doublebill.llm.vector_index import build_index, get_valid_vectors
from doublebill.llm.vector_search import Search, find_nearest_vectors
from doublebill.sources.tables import create_small_dataframe
from tests.llm.support import sample_rows, with_clashing_columns
from tests.support import assert_rows_equal, data_folder


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def assert_close_to_brute_force(result_df, vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows, hits = sorted(result_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in sorted(query_ids) for rank in range(k)
    ]
    for start in range(0, len(rows), k):
        query_id, top_k = rows[start].query_id, rows[start : start + k]
        scores = dict(
            zip(ids[ids != query_id], matrix[ids != query_id] @ vectors[query_id])
        )
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k], rel=1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in top_k}.intersection(
                sorted(scores, key=scores.get)[-k:]
            )
        )
    assert hits >= 0.98 * len(rows)


@pytest.mark.parametrize("length", [40, 700])
def test_estimates_are_unbiased_with_calibrated_errors(length):
    rng = np.random.default_rng(1)
    vectors, queries = (
        rng.standard_normal((n, length)) * rng.uniform(0.1, 9, (n, 1)) + 2
        for n in (3000, 30)
    )
    quantizer = Quantizer.around(vectors.mean(axis=0))
    estimates, errors = quantizer.estimate(queries, *quantizer.encode(vectors))
    z_scores = (estimates - queries @ vectors.T) / errors
    assert abs(z_scores.mean()) < 0.05 and 0.8 < z_scores.std() < 1.1
    assert np.mean(z_scores < -3) < 0.003


def test_error_bounds_prune_most_candidates_before_reranking(spark, monkeypatch):
    rerank_counts, original_rerank = [], Search.rerank

    def rerank_spy(search, pairs_df):
        scored_df = original_rerank(search, pairs_df)
        rerank_counts.append(scored_df.count())
        return scored_df

    monkeypatch.setattr(Search, "rerank", rerank_spy)
    rng = np.random.default_rng(2)
    vectors = dict(
        enumerate(
            (
                rng.standard_normal((6000, 24)) * rng.uniform(0.5, 2, (6000, 1)) + 1
            ).tolist(),
            -50,
        )
    )
    df = make_vectors_df(spark, vectors.items())
    result_df = find_nearest_vectors(df, df.filter("vec_id < 0"), 5, block_rows=2000)
    assert_close_to_brute_force(result_df, vectors, range(-50, 0), 5)
    assert 0 < sum(rerank_counts) < 0.15 * 50 * 6000
    assert find_nearest_vectors(df, df.limit(0), 5).isEmpty()


def test_exact_mode_matches_brute_force_without_broadcast(spark, as_if_huge):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((3000, 8)) * rng.lognormal(0, 1, (3000, 1))
    df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = find_nearest_vectors(
        df, df.filter("vec_id < 150"), 3, recall=1, confidence=math.inf, block_rows=50
    )
    scores = matrix[:150] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores)[:, :3].tolist()
    assert_rows_equal(
        result_df,
        (
            (q, rank, n, float(scores[q, n]))
            for q in range(150)
            for rank, n in enumerate(top_k[q], 1)
        ),
    )


def test_larger_index_scans_smaller_fraction_and_maintains_recall(spark):
    fractions = []
    for count in (4000, 40_000):
        matrix = np.random.default_rng(count).standard_normal((count, 32))
        vectors = dict(
            enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
        )
        df = make_vectors_df(spark, vectors.items())
        corpus_df, queries_df = (
            get_valid_vectors(input_df, "vec_id", "embedding")
            for input_df in (df, df.filter("vec_id < 600"))
        )
        search = Search(build_index(corpus_df, 11), queries_df, 10)
        probes, lists = search.probes_for(0.95), search.index.lists[32]
        assert lists.sizes.sum() == count
        fractions.append(
            (
                lists.probe(matrix[:600], np.full(600, -np.inf), probes[32], 0)
                @ lists.sizes
            ).mean()
            / count
        )
    assert fractions[1] < 0.6 * fractions[0]
    scores = matrix[:600] @ np.transpose(list(vectors.values()))
    expected = {
        (query_id, vec_id)
        for query_id, row in enumerate(np.argsort(-scores)[:, 1:11].tolist())
        for vec_id in row
    }
    assert sum(
        (row.query_id, row.vec_id) in expected
        for row in search.run(probes, 2.0).collect()
    ) > 0.94 * len(expected)


def test_probe_prunes_lists_below_threshold_and_prefers_high_norm_vectors(spark):
    rng = np.random.default_rng(4)
    near_query, high_norm = (
        rng.normal(centre, 0.01, (200, 2)) for centre in ([1, 0], [5, 50])
    )
    df = make_vectors_df(spark, enumerate([*near_query.tolist(), *high_norm.tolist()]))
    lists = build_index(get_valid_vectors(df, "vec_id", "embedding"), 1).lists[2]
    query = np.array([[1.0, 0.0]])
    assert lists.centroids[
        lists.probe(query, np.array([-np.inf]), 1, 0)[0], 1
    ] == pytest.approx([50], abs=0.1)
    assert lists.probe(query, np.array([2.0]), 99, 0) @ lists.sizes == [200]


def test_searches_each_dimensionality_separately(spark):
    rng = np.random.default_rng(5)
    low_dim, high_dim = (
        dict(enumerate(rng.normal(size=shape).tolist(), shape[1]))
        for shape in ((99, 3), (9, 600))
    )
    df = make_vectors_df(spark, [*low_dim.items(), *high_dim.items(), (0, [1.0])])
    result_df = find_nearest_vectors(df, df, 4).cache()
    assert_close_to_brute_force(
        result_df.filter("query_id < 600"), low_dim, list(low_dim), 4
    )
    assert_close_to_brute_force(
        result_df.filter("query_id >= 600"), high_dim, list(high_dim), 4
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    df = make_vectors_df(spark, [(n, [0.1, 0.7, -0.3]) for n in range(90)])
    expected = [
        (q, rank, n)
        for q in range(90)
        for rank, n in enumerate([n for n in range(3) if n != q][:2], 1)
    ]
    assert_rows_equal(
        find_nearest_vectors(df, df, 2, block_rows=40).drop("score"), expected
    )


def test_handles_edge_case_rows(spark):
    unusable = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [3.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = make_vectors_df(spark, [*rows, *enumerate(unusable, 10)])
    expected = [(1, 1, 3, 3.0), (1, 2, 2, -2.0), (2, 1, 1, -2.0), (2, 2, 3, -5.0)]
    assert_rows_equal(
        find_nearest_vectors(df, df.filter("vec_id IS DISTINCT FROM 3"), 5), expected
    )
    assert find_nearest_vectors(df.limit(0), df, 5).isEmpty()
    assert find_nearest_vectors(df, df.limit(0), 5).isEmpty()


def test_recall_on_sample_embeddings(spark):
    vectors = {
        row["vec_id"]: row["embedding"] for row in sample_rows("embeddings", "sf0.1")
    }
    result_df = jobs.nearest_neighbours(spark, data_folder("sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_close_to_brute_force(
        result_df, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
