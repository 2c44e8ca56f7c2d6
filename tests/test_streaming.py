"""Compare streaming jobs with batch results over the full input, with out-of-order rows and mid-stream restarts."""

import random
import re
from collections import defaultdict

import pytest

from doublebill.incremental import counts as stored_counts
from doublebill.operators import tallies
from doublebill.plans import loading, mining, shared_sql
from doublebill.sources import store as store_module
from doublebill.sources.csv_import import RATINGS, read_imported
from doublebill.sources.results import PAIR_COUNTS, TITLED_RULES
from doublebill.sources.store import Store, sum_deltas
from doublebill.sources.tables import SCHEMAS, create_small_dataframe
from doublebill.streaming import jobs, runner
from doublebill.streaming.mining import COUNTED_WATCHES, track_pair_counts, track_rules
from doublebill.streaming.trending import VIEWINGS, WINDOW_COUNTS, track_trending
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    load_baskets,
    connect_duckdb,
    build_ratings,
    settings,
    crash_before_commit,
    write_rows,
    write_tables,
)

SUPPORTS_SQL = f"""
WITH {shared_sql.CHANGED_WATCHES}
SELECT movie_id, count(*) AS support, count(*) >= 100 AS frequent FROM later_watches GROUP BY movie_id"""

INVALID_ROWS = [
    (1, None, 5, 3.0, 100),
    (2, 1, None, 3.0, 100),
    (3, 1, 5, 3.0, None),
    (4, 1, 5, 3.0, 0),
]
DUPLICATE_ROWS = [(5, 1, 5, 3.0, 100), (5, 1, 5, 3.0, 100), (6, 1, 5, 3.0, 3700)]
EDGE_CASE_BATCHES = [
    INVALID_ROWS,
    DUPLICATE_ROWS,
    [],
    DUPLICATE_ROWS + INVALID_ROWS,
    [(7, 1, 6, 3.0, 1900), (8, 2, 5, None, 100)],
]


@pytest.fixture
def folders(tmp_path):
    return {
        "inbox": str(tmp_path / "inbox"),
        "output": str(tmp_path / "output"),
        "files_per_batch": 1,
    }


@pytest.fixture
def deliver(odd_tables, tmp_path):
    def write_batches(table, batch_ids=(0, 1, 2)):
        rows = random.Random(13).sample(odd_tables[table], len(odd_tables[table]))
        for batch_id in batch_ids:
            write_rows(
                tmp_path / "inbox" / f"{batch_id}.parquet", table, rows[batch_id::3]
            )

    return write_batches


def run_with_crash_and_restart(job, *args, **kwargs):
    with crash_before_commit("stream-1"):
        job(*args, **kwargs)
    return job(*args, **kwargs)


def dated(odd_tables):
    rows = (
        (user_id, rated_at, movie_id)
        for _, user_id, movie_id, _, rated_at in odd_tables["ratings"]
    )
    return sorted(row for row in rows if None not in row and row[1] > 0)


def test_distinct_watches_are_deduplicated_across_restarts(
    spark, odd_dir, deliver, folders
):
    deliver("ratings", [0])
    jobs.stream_distinct_watches(spark, **folders)
    deliver("ratings", [1, 2])
    assert_matches_sql(
        jobs.stream_distinct_watches(spark, **folders),
        loading.DISTINCT_WATCHES_SQL,
        odd_dir,
    )
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_SETTINGS)


def test_item_support_matches_batch_result(spark, odd_dir, deliver, folders):
    deliver("rating_changes")
    assert_matches_sql(
        run_with_crash_and_restart(jobs.stream_item_support, spark, odd_dir, **folders),
        SUPPORTS_SQL,
        odd_dir,
    )


def test_pair_counts_match_batch_result(spark, odd_dir, deliver, folders):
    deliver("ratings")
    assert_matches_sql(
        run_with_crash_and_restart(jobs.stream_pair_counts, spark, **folders),
        mining.PAIR_COUNTS_SQL,
        odd_dir,
    )


def test_rules_match_batch_result(spark, odd_dir, deliver, folders):
    deliver("ratings")
    rules_df = run_with_crash_and_restart(jobs.stream_rules, spark, odd_dir, **folders)
    assert_matches_sql(rules_df, mining.TITLED_RULES_SQL, odd_dir)


def test_running_stream_publishes_then_retracts_rule(spark, tmp_path):
    movies_df = create_small_dataframe(
        spark, [(1, 1, "Ash", None), (2, 2, "Beech", None)], SCHEMAS["movies"]
    )
    input_dir = tmp_path / "inbox"
    store = Store(spark, tmp_path / "output")
    write_rows(
        input_dir / "first.parquet",
        "ratings",
        build_ratings({1: [1, 2], 2: [1, 2], 3: [2]}),
    )
    ratings_stream = spark.readStream.schema(SCHEMAS["ratings"]).parquet(str(input_dir))
    query = track_rules(
        ratings_stream, movies_df, store, min_support=2, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(store.read(TITLED_RULES), [(1, 2, 1.0, 2, "Ash", "Beech")])
        write_rows(tmp_path / "second.parquet", "ratings", build_ratings({4: [1]}))
        (tmp_path / "second.parquet").rename(input_dir / "second.parquet")
        query.processAllAvailable()
        assert_rows_equal(store.read(TITLED_RULES), [])
    finally:
        query.stop()


def test_rules_store_distinct_watches_of_known_movies_without_state_operators(
    spark, tmp_path
):
    movies_df = create_small_dataframe(
        spark, [(1, 1, "Ash", None), (2, 2, "Beech", None)], SCHEMAS["movies"]
    )
    input_dir = tmp_path / "inbox"
    store = Store(spark, tmp_path / "output")
    write_rows(
        input_dir / "first.parquet", "ratings", build_ratings({1: [1, 2, 2, 7], 2: [2]})
    )
    query = track_rules(
        spark.readStream.schema(SCHEMAS["ratings"]).parquet(str(input_dir)),
        movies_df,
        store,
        min_support=1,
    )
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert_rows_equal(store.read(COUNTED_WATCHES), [(1, 1), (1, 2), (2, 2)])
    assert_rows_equal(store.read(TITLED_RULES), [(1, 2, 1.0, 1, "Ash", "Beech")])


def test_rules_shuffle_counter_blocks_for_large_batches(
    spark, odd_dir, deliver, folders, written_plans, monkeypatch
):
    monkeypatch.setattr(tallies, "MIN_WATCHES", 0)
    monkeypatch.setattr(tallies, "CELLS_PER_BATCH", 100)
    deliver("ratings")
    rules_df = run_with_crash_and_restart(jobs.stream_rules, spark, odd_dir, **folders)
    assert_matches_sql(rules_df, mining.TITLED_RULES_SQL, odd_dir)
    shuffle_keys = [
        re.findall(r"hashpartitioning\((\w+)", plan)
        for plan in written_plans
        if "MapInArrow tally" in plan
    ]
    assert shuffle_keys == [["first"]] * 4


def test_rules_aggregate_only_pairs_that_can_reach_min_confidence(
    spark, tmp_path, folders, monkeypatch
):
    captured_deltas = []

    def capture_and_sum_deltas(deltas_df):
        captured_deltas[:] = map(tuple, deltas_df.collect())
        return sum_deltas(deltas_df)

    monkeypatch.setattr(
        stored_counts, "PAIR_COUNTS", PAIR_COUNTS._replace(fold=capture_and_sum_deltas)
    )
    data_dir = write_tables(
        tmp_path / "data",
        movies=[(movie_id, movie_id, None, None) for movie_id in (1, 2, 3)],
    )
    for batch_id in range(3):
        baskets = dict(enumerate([[1, 2], [1], [2, 3], [2], [3], [3]], 10 * batch_id))
        write_rows(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            "ratings",
            build_ratings(baskets),
        )
    rules_df = jobs.stream_rules(
        spark, data_dir, **folders, min_support=6, min_confidence=0.5
    )
    assert_rows_equal(rules_df, [(1, 2, 0.5, 3, None, None)])
    assert captured_deltas == [(1, 2, 1)] * 3


def test_trending_films_match_batch_result(spark, odd_tables, deliver, folders):
    week_seconds = 604_800
    viewers_by_window = defaultdict(lambda: defaultdict(set))
    for user_id, rated_at, movie_id in dated(odd_tables):
        for week_offset in range(4):
            viewers_by_window[(rated_at // week_seconds - week_offset) * week_seconds][
                movie_id
            ].add(user_id)
    expected = [
        (window_start, rank, movie_id, len(viewers[movie_id]))
        for window_start, viewers in viewers_by_window.items()
        for rank, (_, movie_id) in enumerate(
            sorted((-len(users), movie_id) for movie_id, users in viewers.items())[:10],
            1,
        )
    ]
    deliver("ratings")
    assert_rows_equal(
        run_with_crash_and_restart(jobs.stream_trending_films, spark, **folders),
        expected,
    )


@pytest.mark.parametrize(
    ("track", "steps", "most_writes"),
    [
        (track_pair_counts, {"counted_watches"}, 4),
        (track_trending, {"viewings", "window_counts"}, 8),
    ],
)
def test_state_writes_per_new_watch_are_bounded_regardless_of_history_size(
    spark, tmp_path, track, steps, most_writes
):
    input_dir = tmp_path / "inbox"
    store = Store(spark, tmp_path / "output")
    for name, baskets in (
        ("history", {1: range(300), 2: range(300)}),
        ("news", {1: [0, 300]}),
    ):
        write_rows(input_dir / f"{name}.parquet", "ratings", build_ratings(baskets))
        query = track(
            spark.readStream.schema(SCHEMAS["ratings"]).parquet(str(input_dir)), store
        )
        query.awaitTermination()
    writes = [
        (operator.operatorName, operator.numRowsUpdated)
        for operator in query.lastProgress.stateOperators
    ]
    for table in (COUNTED_WATCHES, VIEWINGS, WINDOW_COUNTS):
        new_paths = set(store.paths(table.name)) - set(
            store.paths(table.name, as_of="stream-0")
        )
        writes += [(table.name, spark.read.parquet(path).count()) for path in new_paths]
    assert {name for name, _ in writes} == steps
    assert 0 < sum(row_count for _, row_count in writes) <= most_writes


def test_pair_counts_filter_history_to_users_in_batch(
    spark, tmp_path, folders, written_plans
):
    for batch_id, baskets in enumerate([{9: [1, 2], 8: [1, 2]}, {9: [2, 3, 3]}]):
        write_rows(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            "ratings",
            build_ratings(baskets),
        )
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            pair_counts_df = jobs.stream_pair_counts(spark, **folders)
    assert_rows_equal(pair_counts_df, [(1, 2, 2), (1, 3, 1), (2, 3, 1)])
    assert any(
        "/counted_watches/" in plan and "EqualTo(user_id,9)" in plan
        for plan in written_plans
    )


def test_late_viewings_are_deduplicated_and_backfill_only_missing_windows(
    spark, tmp_path, folders
):
    week_seconds = 604_800
    for batch_id, weeks in enumerate([(10, 17), (10, 12, 13, 16)]):
        write_rows(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            "ratings",
            [(n, 1, 5, 3.0, n * week_seconds) for n in weeks],
        )
        trending_df = jobs.stream_trending_films(spark, **folders)
    assert_rows_equal(
        trending_df,
        [(start_week * week_seconds, 1, 5, 1) for start_week in range(7, 18)],
    )
    assert Store(spark, folders["output"]).read(VIEWINGS).count() == 5


def test_trending_scans_each_batch_twice_and_history_once(
    spark, tmp_path, folders, run_plans
):
    for batch_id in range(2):
        baskets = dict.fromkeys(range(1000), [batch_id])
        write_rows(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            "ratings",
            build_ratings(baskets),
        )
    jobs.stream_trending_films(spark, **folders)
    assert sum("ExistingRDD" in plan for plan in run_plans) == 2 * 2
    assert sum("/output/viewings/" in plan for plan in run_plans) == 1
    assert (
        sum(plan.count("Exchange hashpartitioning(user_id") for plan in run_plans) == 2
    )


def test_trending_ignores_empty_invalid_and_duplicate_batches_during_compaction(
    spark, tmp_path, folders, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UNFOLDED_PARTS", 2)
    for batch_id, rows in enumerate(EDGE_CASE_BATCHES):
        write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", "ratings", rows)
        trending_df = jobs.stream_trending_films(spark, **folders, weeks=1)
    assert_rows_equal(trending_df, [(0, 1, 5, 2), (0, 2, 6, 1)])
    store = Store(spark, folders["output"])
    assert store.length(VIEWINGS) == store.read(VIEWINGS).count() == 3


def test_sessions_match_batch_result(spark, odd_tables, deliver, folders):
    sessions = []
    for user_id, rated_at, movie_id in dated(odd_tables):
        if (
            not sessions
            or user_id != sessions[-1][-1][0]
            or rated_at - sessions[-1][-1][1] > 1800
        ):
            sessions.append([])
        sessions[-1].append((user_id, rated_at, movie_id))
    expected = [
        (
            *rows[0][:2],
            rows[-1][1],
            ",".join(map(str, sorted({row[2] for row in rows}))),
        )
        for rows in sessions
    ]
    deliver("ratings")
    assert_rows_equal(
        run_with_crash_and_restart(jobs.stream_sittings, spark, **folders), expected
    )


def test_sessionization_scans_each_batch_twice_and_history_once(
    spark, tmp_path, folders, run_plans
):
    for batch_id in range(2):
        baskets = dict.fromkeys(range(1000), [batch_id])
        write_rows(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            "ratings",
            build_ratings(baskets),
        )
    jobs.stream_sittings(spark, **folders)
    assert sum("ExistingRDD" in plan for plan in run_plans) == 2 * 2
    assert sum("/output/sittings/" in plan for plan in run_plans) == 1


def test_sessions_ignore_empty_invalid_and_duplicate_batches_and_merge_on_late_event(
    spark, tmp_path, folders
):
    for batch_id, rows in enumerate([*EDGE_CASE_BATCHES, [(9, 3, 7, 3.0, 2**63 - 1)]]):
        write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", "ratings", rows)
        sessions_df = jobs.stream_sittings(spark, **folders)
    assert_rows_equal(
        sessions_df,
        [(1, 100, 3700, "5,6"), (2, 100, 100, "5"), (3, 2**63 - 1, 2**63 - 1, "7")],
    )


def test_rule_suggestions_match_batch_result(
    spark, odd_dir, odd_tables, deliver, folders
):
    baskets = load_baskets(odd_dir)
    with connect_duckdb(odd_dir) as connection:
        rules = connection.sql(mining.CONFIDENT_RULES_SQL).fetchall()
    expected = {
        (change_id, user_id, movie_id, consequent, confidence)
        for change_id, _, change_type, user_id, movie_id, _, _ in odd_tables[
            "rating_changes"
        ]
        for antecedent, consequent, confidence, _ in rules
        if change_type == "put"
        and user_id is not None
        and movie_id == antecedent
        and consequent not in baskets.get(user_id, ())
    }
    assert expected
    deliver("rating_changes")
    assert_rows_equal(
        run_with_crash_and_restart(
            jobs.stream_rule_suggestions, spark, odd_dir, **folders
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("job", "table", "row", "history"),
    [
        (
            jobs.stream_item_support,
            "rating_changes",
            (1, 1, "put", 9, 11, 4.0, 5),
            "starting_watches",
        ),
        (
            jobs.stream_rule_suggestions,
            "rating_changes",
            (1, 1, "put", 9, 11, 4.0, 5),
            "seen",
        ),
        (jobs.stream_sittings, "ratings", (1, 9, 11, 4.0, 5), "sittings"),
    ],
)
def test_single_user_batch_pushes_user_filter_down_to_scan(
    spark, odd_dir, tmp_path, folders, written_plans, job, table, row, history
):
    for batch_id in range(2):
        write_rows(
            tmp_path / "inbox" / f"{batch_id}.parquet", table, [(batch_id, *row[1:])]
        )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        job(spark, *[odd_dir] * (table != "ratings"), **folders)
    scans = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if f"/output/{history}/" in line
    ]
    assert sum("EqualTo(user_id,9)" in scan for scan in scans) >= max(1, len(scans) - 1)


def test_ingest_loads_valid_rows_and_records_counts_per_file(spark, tmp_path, folders):
    # The malformed lines are synthetic test data.
    csv_files = {
        "a.csv": "userId,movieId\n1,2\n01,3\n1,3\n2,3\nuserId,movieId\n",
        "b.csv": 'movieId,rating,userId\n7,4.5,3\n"7,4.5,3\n\n',
        "c.csv": "userId,movieId\nx,y\n",
        "d.csv": "userId,movieId\n",
    }
    (tmp_path / "inbox").mkdir()
    for filename, content in csv_files.items():
        (tmp_path / "inbox" / filename).write_text(content)
    ingest_log = run_with_crash_and_restart(
        jobs.stream_ingest_ratings, spark, **folders
    ).collect()
    entries = sorted((path.rpartition("/")[2], *counts) for path, *counts in ingest_log)
    assert entries == [("a.csv", 4, 1, 2), ("b.csv", 1, 2, 1), ("c.csv", 0, 1, 0)]
    imported = read_imported(Store(spark, folders["output"]), RATINGS)
    assert_rows_equal(
        imported.accepted.select("user_id", "movie_id"),
        [(1, 2), (1, 3), (1, 3), (2, 3), (3, 7)],
    )
    assert imported.statuses().select("line_no").distinct().count() == 9
