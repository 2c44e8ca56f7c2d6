from fractions import Fraction
from itertools import permutations

import pytest

from doublebill import operators as ops
from tests.support import (
    assert_rows_equal,
    count_viewers_per_movie,
    generate_random_baskets,
    make_watches_df,
)

CASES = {
    "random": generate_random_baskets(3, users=40, films=14, longest=3),
    "a film that shares no user is strongest": {
        1: {1, 2, 3},
        2: {1, 2},
        **{user: {4, 5, 3} for user in range(3, 9)},
    },
    "a film that everyone watched": {1: {1, 2, 3}, 2: {1, 2, 3}, 3: {3}},
    "no third film": {1: {1, 2}, 2: {1, 2}},
}


def find_confounders_brute_force(baskets, min_confidence):
    viewers = {
        movie: {user for user in baskets if movie in baskets[user]}
        for movie in count_viewers_per_movie(baskets)
    }

    def compute_expected_support(a, b, confounder):
        strata = filter(
            None, [viewers[confounder], baskets.keys() - viewers[confounder]]
        )
        return sum(
            Fraction(
                len(stratum & viewers[a]) * len(stratum & viewers[b]), len(stratum)
            )
            for stratum in strata
        )

    for a, b in permutations(viewers, 2):
        support = len(viewers[a] & viewers[b])
        if support / len(viewers[a]) >= min_confidence:
            candidates = sorted(
                (-compute_expected_support(a, b, movie), movie)
                for movie in viewers.keys() - {a, b}
            )
            ranked = [
                (movie, float(-neg_expected), float(support / -neg_expected))
                for neg_expected, movie in candidates
            ] or [(None,) * 3]
            yield a, b, support / len(viewers[a]), support, *ranked[0]


@pytest.mark.parametrize(
    ("case", "either_plan"),
    [("random", "salted"), *((case, "broadcast") for case in CASES)],
    indirect=["either_plan"],
)
def test_strongest_confounders_match_brute_force(spark, case, either_plan):
    baskets = CASES[case]
    result_df = ops.strongest_confounders(
        ops.mine_pairs(make_watches_df(spark, baskets), 1), len(baskets), 0.2
    )
    assert_rows_equal(result_df, find_confounders_brute_force(baskets, 0.2))
