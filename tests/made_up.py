"""Small input tables for the tests. All titles, accounts and malformed lines are synthetic."""

import random

START_OF_2020 = 1_577_836_800
HIT, UNLISTED, UNWATCHED = 2**33 + 1, 404, 77
SERIES = [[11, 12, 13, 14], [-5, 21, 22], [31, UNLISTED]]
RARE_MOVIE_IDS = list(range(100, 140))
TITLES = [
    'Moss, the "Long" Cut',
    " padded ",
    "back\\slash 100% %s",
    "two\nlines",
    "ñandú 映画 🎬",
    "Twin",
    "Twin",
    "",
    None,
]
GENRES = ["Drama|Comedy", " drama |DRAMA||Noir", "Comedy", "", None, "Western|Noir"]
GAPS_SECONDS = [0, 0, 1, 60, 1800, 1801, 86_400, 604_800, 604_801, 40_000_000]

MALFORMED_LINES = [
    "",
    "   ",
    '"1,2',
    '1,2"',
    ' "1",2',
    '"1"x,2',
    "1;2",
    "1,2,3,4,5",
    "NULL,2",
    "12.0,2",
    "1" * 19 + ",2",
]


def generate_synthetic_tables(seed: int = 3) -> dict[str, list[tuple]]:
    """Generate all input tables with enough rows to meet the default thresholds."""
    rng = random.Random(seed)
    movies = _generate_movies(rng)
    ratings = _generate_ratings(rng)
    return {
        "movies": movies,
        "ratings": ratings,
        "rating_changes": _generate_changes(rng, ratings),
        "movie_lines": _generate_lines(
            {
                "a.csv": [
                    "movieId,title,genres",
                    '1,"Moss, the ""Long"" Cut",Drama',
                    ' 2 , pad ,""',
                    "-3,x,y",
                    "1,,",
                ],
                "b.csv": [
                    '"title",movieId',
                    "back\\,007",
                    '"""",8',
                    "title,movieId",
                    *MALFORMED_LINES,
                ],
                "header only.csv": ["movieId,title"],
                "no id.csv": ["title", "Moss"],
                "broken header.csv": ['"movieId,title', "1,Moss"],
            }
        ),
        "rating_lines": _generate_lines(
            {
                "a.csv": [
                    "movieId,userId,timestamp,rating",
                    "1,2,3,-4.5",
                    '"1"," 2","x","1e3"',
                    "1,2,,4.",
                    "1,٣,3,4",
                ],
                "b.csv": [
                    "userId,movieId",
                    "5,6",
                    "5,6",
                    "9" * 18 + ",0",
                    ",6",
                    *MALFORMED_LINES,
                ],
            }
        ),
        "lineitem": [
            (order, rng.choice([None, *range(12)]))
            for order in range(120)
            for _ in range(order % 5)
        ],
        "part": [(key, rng.choice(["bolt", "nut", None])) for key in range(1, 14)],
    }


def _generate_movies(rng: random.Random) -> list[tuple]:
    ids = [
        HIT,
        UNWATCHED,
        None,
        *(movie for series in SERIES for movie in series if movie != UNLISTED),
        *RARE_MOVIE_IDS,
    ]
    ids += rng.sample(ids, 20)
    line_ids = rng.sample(range(1, 500), len(ids))
    return [
        (line_id, movie, rng.choice(TITLES), rng.choice(GENRES))
        for line_id, movie in zip(line_ids, ids)
    ]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    histories = {}
    for user in range(-10, 1400):
        movies = [HIT] if rng.random() < 0.7 else []
        for series in SERIES:
            if rng.random() < 0.3:
                movies += [
                    movie
                    for position, movie in enumerate(series)
                    if rng.random() < 0.97 - 0.12 * position
                ]
        histories[user * 2_000_000_003] = movies + rng.sample(
            RARE_MOVIE_IDS, rng.choice([0, 0, 1, 2, 6])
        )
    histories |= {
        user: [HIT, *RARE_MOVIE_IDS[user % 3 : 30 + user % 2]] for user in range(1, 9)
    }
    histories[9] = rng.choices([HIT, *RARE_MOVIE_IDS, *SERIES[0]], k=3000)
    rows = []
    for user, movies in histories.items():
        timestamp = START_OF_2020 + rng.choice(
            [-90_000_000, -50_000_000, -3600, 0, 20_000_000]
        )
        for movie in movies + movies[: rng.choice([0, 0, 0, 2])]:
            timestamp += rng.choice(
                GAPS_SECONDS[:6] if len(movies) > 100 else GAPS_SECONDS
            )
            rating = rng.choice([4.0, 4.5, 5.0] * 9 + [0.5, 3.5, -1.0, 99.0])
            row = [
                user,
                movie,
                5.0 if movie == 21 else rating,
                rng.choice([timestamp] * 60 + [0, -7]),
            ]
            rows.append([None if rng.random() < 0.01 else value for value in row])
    return [
        (line_id, *row)
        for line_id, row in zip(rng.sample(range(10 * len(rows)), len(rows)), rows)
    ]


def _generate_changes(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    users = [row[1] for row in rng.sample(ratings, 150)] + [None, *range(20, 80)]
    movies = [None, HIT, 11, 12, 14, 21, 100, 101, 999]
    operations = ["put"] * 8 + ["delete"] * 6 + ["PUT", "ping", "", None]
    rows = [
        (
            change_id,
            rng.randint(1, 3),
            rng.choice(operations),
            rng.choice(users),
            rng.choice(movies),
            rng.choice([None, 2.5, 4.0]),
            rng.choice([None, 0, 5, 5, 6, 7, 7, 8]),
        )
        for change_id in range(1500)
    ]
    return rows + rng.sample(rows, 60)


def _generate_lines(files: dict[str, list[str]]) -> list[tuple]:
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [(3 * i + 5, name, text) for i, (name, text) in enumerate(lines)][::-1]
