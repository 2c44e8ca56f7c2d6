"""Small synthetic rating logs with hand-computed results, covering the boundary values of each job."""

import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from doublebill import plans
from tests.support import assert_rows_equal, build_ratings, write_tables

DAY = 86_400
WEEK = 604_800
START_OF_2020 = 1_577_836_800


class Case(NamedTuple):
    ratings: list[tuple]
    settings: dict
    expected: list[tuple]
    movies: list[tuple] = [
        (1, 1, "Ash", None),
        (2, 2, "Beech", None),
        (3, 3, None, None),
        (4, 4, "Elm", None),
    ]


def build_group_ratings(*groups):
    """Build rating rows from ``(num_users, movie_ids)`` groups, assigning sequential user IDs from 1."""
    return build_ratings(
        dict(
            enumerate(
                (
                    movie_ids
                    for num_users, movie_ids in groups
                    for _ in range(num_users)
                ),
                1,
            )
        )
    )


def build_timestamped_ratings(*rows):
    """Build rating rows from ``(user_id, movie_id, rated_at)`` tuples."""
    return [
        (line_no, user_id, movie_id, 3.0, rated_at)
        for line_no, (user_id, movie_id, rated_at) in enumerate(rows)
    ]


def build_star_ratings(*rows):
    """Build rating rows from ``(user_id, movie_id, rating)`` tuples."""
    return [
        (line_no, user_id, movie_id, rating, 1)
        for line_no, (user_id, movie_id, rating) in enumerate(rows)
    ]


# 20 users: 7 watch movies 1 and 2, 3 watch only movie 1, and the other 10 watch only movie 3.
SEVEN_OF_TEN_RATINGS = build_group_ratings((7, [1, 2]), (3, [1]), (10, [3]))
ASH_TO_BEECH_RULE_TEXT = (
    "If a user watches 'Ash', they also watch 'Beech' with confidence 0.70 (support=7)"
)
RARE_MOVIE_IDS = list(range(100, 120))

CASES = {
    "prune_baskets": Case(
        build_ratings({1: [10, 9, 9, 7], 2: [9, 10], 3: [8, None], 4: [10], None: [8]}),
        {"min_support": 2},
        [(1, "9,10", 2), (2, "9,10", 2), (4, "10", 1)],
    ),
    "audit_inputs": Case(
        [
            (1, 1, 1, 0.5, 1),
            (2, 1, 1, 5.0, 0),
            (3, None, 2, 5.5, None),
            (4, 1, None, None, -1),
            (5, None, 9, 0.4, 1),
        ],
        {},
        [
            *[
                ("null_key", 3),
                ("repeated_watch", 1),
                ("unknown_film", 1),
                ("bad_rating", 3),
                ("bad_time", 3),
            ],
            *[
                ("null_film_id", 2),
                ("repeated_film_id", 1),
                ("untitled_film", 1),
                ("unwatched_film", 1),
            ],
        ],
        [
            (1, 1, "Ash", None),
            (2, 1, "", None),
            (3, 2, " ", None),
            (4, None, "x", None),
            (5, None, None, None),
        ],
    ),
    "basket_size_profile": Case(
        build_group_ratings((2, [1, 2, 3]), (2, [1, 2]), (1, [1, 8]), (1, [9])),
        {"min_support": 2},
        [(3, 2, 6, 0.75), (2, 2, 2, 1.0), (1, 1, 0, 1.0), (0, 1, 0, 1.0)],
    ),
    "rules_among_most_watched": Case(
        build_group_ratings((2, [4, 3, 2, 9]), (1, [4, 9])),
        {"num_movies": 2, "min_support": 2},
        [(2, 4, 1.0, 2, "Beech", "Elm")],
    ),
    "rule_measures": Case(
        SEVEN_OF_TEN_RATINGS,
        {"min_support": 7},
        [
            (1, 2, 0.7, 7, 2.0, 0.175, 0.65 / 0.3, True),
            (2, 1, 1.0, 7, 2.0, 0.175, None, True),
        ],
    ),
    # This significance level corresponds to z = 2, which makes the interval bounds simple fractions.
    "rule_confidence_bounds": Case(
        build_group_ratings((12, [1, 2]), (4, [3, 4]), (9, [2, 4])),
        {"min_support": 4, "risk": math.erfc(math.sqrt(2))},
        [(1, 2, 1.0, 12, 12, 12 / 16, 1.0, True), (3, 4, 1.0, 4, 4, 4 / 8, 1.0, False)],
    ),
    "significant_pairs": Case(
        build_group_ratings((8, [1, 2]), (6, [3]), (1, [3, 4]), (1, [5])),
        {"min_support": 1},
        [(1, 2, 8, 4.0, 32 * math.log(2))],
    ),
    "avoided_pairs": Case(
        build_group_ratings((7, [1]), (3, [1, 3]), (9, [2, 3, 4]), (1, [2])),
        {},
        [(1, 2, 0, 5.0), (1, 3, 3, 6.0)],
    ),
    "threshold_grid": Case(
        SEVEN_OF_TEN_RATINGS,
        {"min_supports": [7, 8], "min_confidence_pcts": [70, 71]},
        [(7, 70, 3, 2, 10), (7, 71, 3, 1, 7), (8, 70, 2, 0, 0), (8, 71, 2, 0, 0)],
    ),
    "cohort_rule_stability": Case(
        build_group_ratings((3, [1, 2]), (1, [1]), (5, [2])),
        {"min_support": 2},
        [(1, 1, 0, 0, None), (2, 2, 2, 1, 0.25), (4, 4, 2, 1, 0.0), (8, 9, 1, 1, 0.0)],
    ),
    "rule_holdout_check": Case(
        build_ratings(
            {
                1: [1, 2],
                2: [1, 2],
                3: [3, 4],
                4: [3, 4],
                6: [4],
                0: [1, 2],
                -5: [1],
                10: [4],
            }
        ),
        {"min_support": 2},
        [
            (1, 2, 1.0, 2, 2, 1, 0.5),
            (2, 1, 1.0, 2, 1, 1, 1.0),
            (3, 4, 1.0, 2, 0, 0, None),
        ],
    ),
    "rules_by_viewer_activity": Case(
        build_group_ratings(
            (2, [1, 2, 5, 6, 7]),
            (1, [1, 2, *RARE_MOVIE_IDS[:4]]),
            (1, [1, 2, *RARE_MOVIE_IDS[:18]]),
            (1, [1, *RARE_MOVIE_IDS]),
            (2, [2]),
        ),
        {"min_support": 4},
        [
            (1, 2, "light", 2, 2, 1.0),
            (1, 2, "regular", 2, 2, 1.0),
            (1, 2, "heavy", 1, 0, 0.0),
        ],
    ),
    "liked_film_rules": Case(
        build_star_ratings(
            (1, 1, 4.0),
            (1, 2, 5.0),
            (1, 2, 0.0),
            (2, 1, 1.0),
            (2, 1, 4.5),
            (2, 2, 5.0),
            (2, 2, 3.5),
            (3, 2, 5.5),
        ),
        {"min_support": 1},
        [(2, 1, 1.0, 1)],
    ),
    "genre_rules": Case(
        build_group_ratings((2, [1]), (1, [2, 3, 9])),
        {"min_support": 2},
        [("noir", "drama", 1.0, 2)],
        [
            (1, 1, "Ash", "Western"),
            (2, 1, "Ash", " Noir ||DRAMA|noir"),
            (3, 2, "Beech", "drama"),
            (4, 3, "Elm", None),
        ],
    ),
    "similar_films": Case(
        build_group_ratings((1, [1, 2, 9]), (1, [1, 3]), (1, [2]), (1, [3])),
        {"k": 1, "min_support": 2},
        [(1, 1, 2, 1, 1 / 3), (2, 1, 1, 1, 1 / 3), (3, 1, 1, 1, 1 / 3)],
    ),
    "recommend_from_rules": Case(
        build_group_ratings((3, [1, 2, 3, 4]), (1, [2, 1])),
        {"k": 1, "min_support": 3},
        [(4, 1, 3, 0.75, 1)],
    ),
    "recommendation_hit_rate": Case(
        build_group_ratings((3, [1, 2, 8]), (1, [1, 2, 1]), (5, [3]), (2, [4, 3])),
        {"k": 1, "min_support": 3},
        [("popular", 6, 6, 2, 2 / 6), ("rules", 6, 1, 1, 1 / 6)],
    ),
    "rating_correlation": Case(
        build_star_ratings(
            *[
                (1, 1, 5.0),
                (1, 1, 1.0),
                (2, 1, 2.0),
                (3, 1, 3.0),
                (4, 1, 5.0),
                (1, 2, 1.0),
                (2, 2, 3.0),
                (3, 2, 2.0),
            ],
            *[(2, 3, 4.0), (3, 3, 4.0), (4, 3, 4.0), (4, 2, 7.0)],
        ),
        {"min_support": 3, "min_raters": 3},
        [(1, 2, 3, 0.5), (1, 3, 3, None)],
    ),
    "identical_baskets": Case(
        build_ratings(
            {5: [10, 9], -2: [9, 10, 9], 3: [9], 4: [9, None], 6: [9, 10, 11]}
        ),
        {},
        [("9,10", 2, 2, -2), ("9", 1, 2, 3)],
    ),
    # One viewer is exactly 2% of the 50 users in 2019, but below the support threshold for the 51 users in 2020.
    "yearly_rules": Case(
        build_timestamped_ratings(
            *[
                (0, movie_id, rated_at)
                for movie_id in (1, 2)
                for rated_at in (START_OF_2020 - 1, START_OF_2020)
            ],
            *[(user_id, 3, START_OF_2020 - 1) for user_id in range(1, 50)],
            *[(user_id, 3, START_OF_2020) for user_id in range(1, 51)],
        ),
        {},
        [(2019, 1, 2, 1.0, 1), (2019, 2, 1, 1.0, 1)],
    ),
    "rule_drift": Case(
        build_timestamped_ratings(
            *[(1, 1, 9), (1, 2, 9), (1, 2, 11), (2, 2, 9), (3, 1, 10), (3, 2, 10)],
            *[(4, 3, 9), (4, 4, 9), (5, 3, 10), (6, 4, 10)],
        ),
        {"split_at": 10, "min_support": 1},
        [
            (1, 2, 1.0, 1.0, "kept"),
            (2, 1, 0.5, 1.0, "gained"),
            (3, 4, 1.0, 0.0, "lost"),
            (4, 3, 1.0, 0.0, "lost"),
        ],
    ),
    "rule_watch_order": Case(
        build_timestamped_ratings(
            *[(1, 1, 10), (1, 2, 5), (2, 1, 10), (2, 2, 10)],
            *[(3, 1, 10), (3, 2, 13), (4, 1, 10), (4, 2, 30), (4, 1, 99)],
        ),
        {"min_support": 4},
        [(1, 2, 4, 2, 1, 1, 0), (2, 1, 4, 1, 2, 1, -3)],
    ),
    "sitting_pairs": Case(
        build_timestamped_ratings(
            *[(1, 1, 100), (1, 2, 1900), (1, 3, 3701), (1, 2, 9000), (1, 1, 9000)],
            *[(2, 1, 1), (2, 4, 1801), (2, 2, 3601)],
        ),
        {},
        [(1, 2, 3, 2), (1, 4, 1, 1), (2, 4, 1, 1)],
    ),
    "follow_within_week": Case(
        build_timestamped_ratings(
            *[(1, 1, 5), (1, 2, 5 + WEEK), (2, 1, 5), (2, 2, 6 + WEEK)],
            *[(3, 1, 5), (3, 2, 5), (4, 2, 5), (4, 1, 6), (5, 1, 1)],
        ),
        {"min_support": 4},
        [(1, 2, 1, 1 / 5), (2, 1, 1, 1 / 4)],
    ),
    "next_film_transitions": Case(
        build_timestamped_ratings(
            (1, 2, 5),
            (1, 1, 5),
            (1, 3, 10**9),
            (1, 1, 7),
            (2, 1, 1),
            (2, 3, 2),
            (2, 2, 0),
        ),
        {},
        [(1, 2, 1, 0.5), (1, 3, 1, 0.5), (2, 3, 1, 1.0)],
    ),
    "closed_itemsets": Case(
        build_group_ratings((2, [1, 2, 10]), (1, [1, 2, 4]), (1, [1])),
        {"min_support": 2},
        [("1", 1, 4, False), ("1,2", 2, 3, False), ("1,2,10", 3, 2, True)],
    ),
    "cohort_workload": Case(
        build_group_ratings((1, [9]), (2, [1, 2, 3]), (1, [1, 4])),
        {"sizes": [0, 1, 2, 9], "min_support": 2},
        [(0, 0, 0, 0, 0), (1, 1, 3, 0, 0), (2, 2, 6, 6, 3), (9, 3, 8, 6, 3)],
    ),
    "preview_pairs": Case(
        build_group_ratings((2, [3, 2, 1]), (1, [1, 2])),
        {"min_support": 2, "n": 2},
        [
            (1, 2, 3, "Ash", "Beech", "Ash & Beech — watched together by 3 users"),
            (1, 3, 2, "Ash", None, "Ash &  — watched together by 2 users"),
        ],
    ),
    "preview_rules": Case(
        SEVEN_OF_TEN_RATINGS,
        {"min_support": 7, "n": 1},
        [(1, 2, 0.7, 7, "Ash", "Beech", ASH_TO_BEECH_RULE_TEXT)],
    ),
    # Movie 2 becomes frequent on day 2. Rule 1 -> 2 is dropped on day 4 (confidence 2/3) and returns on day 6 (3/4).
    "rule_history": Case(
        build_timestamped_ratings(
            *[(1, 1, 1), (1, 2, 1), (2, 1, DAY), (2, 2, 3 * DAY - 1)],
            *[(3, 1, 4 * DAY), (4, 2, 5 * DAY), (4, 1, 6 * DAY)],
        ),
        {"min_support": 2},
        [
            (1, 2, 2, 4, 1.0, 2),
            (1, 2, 6, None, 0.75, 3),
            (2, 1, 2, 5, 1.0, 2),
            (2, 1, 6, None, 1.0, 3),
        ],
    ),
    "co_watch_drivers": Case(
        build_group_ratings((2, [1, 2]), (1, [1, 3]), (1, [4]), (1, [9])),
        {"min_support": 1},
        [
            (2, 0, 1, 2, 1.5, 2 / 1.5, 1),
            (1, 1, 2, 1, 1.25, 0.8, 1),
            (0, -1, 3, 0, 1.5, 0.0, 0),
        ],
        [
            (1, 1, "A (1990)", "x|y"),
            (2, 2, "B (1990) ", "Y| x|x"),
            (3, 3, "C (2009)", "y"),
            (4, 4, "(1990) D", None),
        ],
    ),
}


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Yield futures for the selected cases, run concurrently because tables this small leave most cores idle."""

    def run_case(name, data_dir):
        assert_rows_equal(
            getattr(plans, name)(spark, data_dir, **CASES[name].settings),
            CASES[name].expected,
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    data_dirs = {
        name: write_tables(
            tmp_path_factory.mktemp(name),
            ratings=CASES[name].ratings,
            movies=CASES[name].movies,
        )
        for name in selected
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_case, name, data_dir)
        for name, data_dir in data_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(checks, name):
    checks[name].result()
