import random
from itertools import pairwise, permutations, product

import numpy as np
import pytest

from doublebill import operators as ops
from doublebill import plans
from doublebill.sources.tables import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    load_baskets,
    count_viewers_per_movie,
    count_itemsets,
    build_ratings,
    write_tables,
)


def create_rules_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "antecedent long, consequent long, confidence double"
    )


def compute_expected_pagerank(baskets, min_support):
    movies = sorted(
        movie
        for movie, viewer_count in count_viewers_per_movie(baskets).items()
        if viewer_count >= min_support
    )
    pair_counts = count_itemsets(baskets, 2)
    weights = np.array(
        [[pair_counts[min(a, b), max(a, b)] for b in movies] for a in movies], float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(movies)) - 0.85 * transitions.T,
        np.full(len(movies), 0.15 / len(movies)),
    )
    return zip(movies, scores.tolist())


def test_connected_components_on_long_path_star_and_cycle(spark):
    path = random.Random(7).sample(range(-10, 50), 60)
    subgraphs = [
        list(pairwise(path)),
        [(movie, 150) for movie in range(100, 130)],
        [(200, 201), (201, 200)],
    ]
    rules_df = create_small_dataframe(
        spark,
        [edge for edges in subgraphs for edge in edges],
        "antecedent long, consequent long",
    )
    components = [{movie for edge in edges for movie in edge} for edges in subgraphs]
    assert_rows_equal(
        ops.connected_components(rules_df),
        ((movie, min(component)) for component in components for movie in component),
    )


def test_rule_chains_match_floyd_warshall(spark):
    rng = random.Random(8)
    edges = {
        edge: rng.choice([0.3, 0.7, 0.95, 1.0])
        for edge in rng.sample(list(permutations(range(9), 2)), 18)
    }
    edges |= dict.fromkeys(pairwise(range(8, 20)), 0.99) | {(8, 19): 0.7, (9, 8): 1.0}
    best = {edge: (1, confidence) for edge, confidence in edges.items()}
    for via, a, b in product(range(20), repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            (h1, s1), (h2, s2), (hops, strength) = (
                best[a, via],
                best[via, b],
                best.get((a, b), (99, 0)),
            )
            best[a, b] = min(hops, h1 + h2), max(strength, s1 * s2)
    assert best[8, 19] == (1, pytest.approx(0.99**11))
    chains_df = ops.rule_chains(
        create_rules_df(
            spark, [(*edge, confidence) for edge, confidence in edges.items()]
        )
    )
    assert_rows_equal(
        chains_df, (endpoints + metrics for endpoints, metrics in best.items())
    )


def test_pagerank_matches_exact_solution_on_edge_case_data(spark, odd_dir):
    assert_rows_equal(
        plans.film_pagerank(spark, odd_dir),
        compute_expected_pagerank(load_baskets(odd_dir), 100),
    )


def test_pagerank_with_isolated_node_and_slow_mixing_components(spark, tmp_path):
    baskets = dict(enumerate([[1, 2], [1, 2], [1, 3], [3, 4], [4, 5], [6, 7], [8]]))
    scores_df = plans.film_pagerank(
        spark, write_tables(tmp_path, ratings=build_ratings(baskets)), min_support=1
    )
    assert_rows_equal(scores_df, compute_expected_pagerank(baskets, 1))


def test_detects_planted_communities(spark, tmp_path):
    rng = random.Random(9)
    communities = [range(0, 12), range(20, 30), range(40, 48)]
    baskets = {
        user: [
            *rng.sample(communities[user % 3], 4),
            rng.choice(rng.choice(communities)),
        ]
        for user in range(600)
    }
    ratings = build_ratings(baskets | {-1: [99, None, 99], None: [0, 20]})
    result_df = plans.film_communities(
        spark, write_tables(tmp_path, ratings=ratings), min_support=1
    )
    expected = [
        (movie, community[0], len(community))
        for community in [*communities, [99]]
        for movie in community
    ]
    assert_rows_equal(
        result_df.select("movie_id", "community_id", "community_size"), expected
    )
    assert all(
        row.inside_share > 1.5 * row.expected_share
        for row in result_df.collect()
        if row.movie_id != 99
    )
