import pytest

from doublebill import plans
from doublebill.incremental import counts, lookups, watch_table
from doublebill.incremental.lookups import build_key_filter
from doublebill.plans import deliveries, shared_sql
from doublebill.scratch import materialize_with_size
from doublebill.sources import store as store_module
from doublebill.sources.data_folder import read_table
from doublebill.sources.results import FILM_COUNTS, PAIR_COUNTS, RULES
from doublebill.sources.store import Store
from tests import support
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    build_ratings,
    crash_before_commit,
    make_watches_df,
    write_tables,
)


def get_committed_labels(store):
    return ["-".join(label.split("-")[:2]) for label in store.labels()]


def test_late_put_does_not_restore_deleted_watch_and_invalid_changes_are_quarantined(
    spark, tmp_path
):
    invalid = [
        (5, 1, "PUT", 1, 3, 1.0, 9),
        (6, 2, "put", 1, 3, 1.0, None),
        (7, 2, None, 1, 3, None, 9),
    ]
    changes = [
        (1, 1, "delete", 1, 1, None, 20),
        (2, 2, "put", 1, 1, 5.0, 10),
        (4, 1, "put", 1, 2, None, 10),
        (3, 2, "delete", 1, 2, None, 10),
        (8, 2, "delete", 2, 9, None, 10),
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=build_ratings({1: [1, 2], 2: [1]}),
        rating_changes=changes + invalid,
    )
    assert_rows_equal(
        plans.merge_rating_changes(spark, data_dir, tmp_path / "out"),
        [(1, 2, None, 10), (2, 1, 3.0, 180)],
    )
    assert_rows_equal(
        Store(spark, tmp_path / "out").read(watch_table.QUARANTINE), invalid
    )


def test_counts_resume_after_crash_and_ignore_replayed_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UNFOLDED_PARTS", 2)
    store = Store(spark, tmp_path)
    with crash_before_commit("batch-2"):
        plans.update_pair_counts(spark, odd_dir, tmp_path)
    assert get_committed_labels(store) == ["start", "batch-1"]

    for _ in range(2):
        changed_pairs_df = plans.update_pair_counts(spark, odd_dir, tmp_path)
        assert_matches_sql(changed_pairs_df, deliveries.UPDATE_PAIR_COUNTS_SQL, odd_dir)
        assert get_committed_labels(store) == ["start", "batch-1", "batch-2", "batch-3"]

    with store.commit("sent-again"):
        replayed_df = read_table(spark, odd_dir, "rating_changes").filter(
            "batch_no = 1"
        )
        counts.update_counts(
            store, watch_table.merge_and_diff(store, replayed_df, ["user_id"])
        )
    sql_prefix = f"WITH {shared_sql.CHANGED_WATCHES} SELECT"
    assert_matches_sql(
        watch_table.get_current_watches(store),
        deliveries.MERGE_RATING_CHANGES_SQL,
        odd_dir,
    )
    assert_matches_sql(
        store.read(PAIR_COUNTS),
        f"{sql_prefix} * FROM {shared_sql.pairs('later_watches')}",
        odd_dir,
    )
    support_sql = (
        f"{sql_prefix} movie_id, count(*) AS support FROM later_watches GROUP BY ALL"
    )
    assert_matches_sql(store.read(FILM_COUNTS), support_sql, odd_dir)


def test_refresh_upserts_and_deletes_rules_idempotently(spark, tmp_path):
    ratings = build_ratings(
        {1: [1, 2], 2: [1, 2], 3: [1, 2], 4: [3, 4], 5: [3, 4], 6: [5, 6], 7: [5]}
    )
    changes = [
        (1, 1, "put", 8, 1, None, 1),
        (2, 1, "delete", 5, 4, None, 1),
        (3, 1, "put", 7, 6, None, 1),
    ]
    data_dir = write_tables(tmp_path, ratings=ratings, rating_changes=changes)
    store = Store(spark, tmp_path / "out")
    expected = [
        (1, 2, "kept", 1.0, 0.75),
        (2, 1, "kept", 1.0, 1.0),
        (3, 4, "dropped", 1.0, None),
        (4, 3, "dropped", 1.0, None),
        (5, 6, "added", None, 1.0),
        (6, 5, "added", None, 1.0),
    ]
    assert_rows_equal(
        plans.rule_changes(spark, data_dir, store.folder, min_support=2), expected
    )
    (rules_path,) = store.paths(RULES.name)
    assert_rows_equal(
        spark.read.parquet(rules_path),
        [(1, 2, 0.75, 3), (2, 1, 1.0, 3), (5, 6, 1.0, 2), (6, 5, 1.0, 2)],
    )
    assert_rows_equal(
        plans.rule_changes(spark, data_dir, store.folder, min_support=2), expected
    )
    assert store.paths(RULES.name) == [rules_path]


def test_batch_with_new_rows_is_reprocessed(spark, tmp_path):
    ratings = build_ratings({1: [1, 2]})
    invalid = (2, 1, "ping", 1, 1, None, 5)
    changes = [(1, 1, "put", 1, 3, None, 5), invalid]
    initial_dir = write_tables(
        tmp_path / "first", ratings=ratings, rating_changes=changes
    )
    updated_dir = write_tables(
        tmp_path / "grown",
        ratings=ratings,
        rating_changes=[*changes, (3, 1, "delete", 1, 2, None, 6)],
    )
    assert_rows_equal(
        plans.update_pair_counts(spark, initial_dir, tmp_path / "out"),
        [(1, 3, 0, 1), (2, 3, 0, 1)],
    )
    assert_rows_equal(
        plans.update_pair_counts(spark, updated_dir, tmp_path / "out"),
        [(1, 2, 1, 0), (1, 3, 0, 1)],
    )
    store = Store(spark, tmp_path / "out")
    assert_rows_equal(store.read(PAIR_COUNTS), [(1, 3, 1)])
    assert_rows_equal(store.read(watch_table.QUARANTINE), [invalid])


def test_batches_share_one_scan_and_skip_invalid_and_duplicate_rows(
    spark, tmp_path, run_plans
):
    ratings = [
        *build_ratings({1: [1, 2, 2], 2: [1, 3]}),
        (6, None, 1, 3.0, 1),
        (7, 1, None, 3.0, 1),
    ]
    puts = [
        (1, 1, "put", 1, 3, None, 5),
        (1, 1, "put", 1, 3, None, 5),
        (2, 1, "put", 9, 1, None, 5),
    ]
    invalid = [(3, 2, "put", None, 1, None, 5), (4, 2, "delete", 2, None, None, 5)]
    deletes = [(5, 3, "delete", 1, 1, None, 6), (6, 3, "delete", 2, 3, None, 6)]
    data_dir = write_tables(
        tmp_path, ratings=ratings, rating_changes=puts + invalid + deletes
    )
    changed_pairs_df = plans.update_pair_counts(spark, data_dir, tmp_path / "out")
    plans_after_init = run_plans[
        max(i for i, plan in enumerate(run_plans) if "hash(change_id" in plan) :
    ]
    assert sum("/starting_watches/" in plan for plan in plans_after_init) == 1
    assert_rows_equal(changed_pairs_df, [(1, 2, 1, 0), (1, 3, 1, 0), (2, 3, 0, 1)])
    assert_rows_equal(
        Store(spark, tmp_path / "out").read(FILM_COUNTS), [(1, 2), (2, 1), (3, 1)]
    )


@pytest.mark.parametrize(
    ("setting", "value", "shared"),
    [
        ("ROWS_PER_NAME", 1, False),
        ("BROADCAST_BYTES", 10**6, False),
        ("BROADCAST_BYTES", 0, True),
    ],
)
def test_prefetch_is_skipped_when_lookups_prune_pages_or_avoid_shuffle(
    spark, tmp_path, as_if_huge, monkeypatch, setting, value, shared
):
    monkeypatch.setattr(watch_table, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(watch_table, setting, value)
    changes = [(1, 1, "put", 1, 3, None, 5), (2, 2, "put", 2, 3, None, 5)]
    data_dir = write_tables(
        tmp_path,
        ratings=build_ratings({1: [1, 2], 2: [1], 3: [1]}),
        rating_changes=changes,
    )
    store = Store(spark)
    store.once(
        "start",
        watch_table.initialize_watches,
        store,
        read_table(spark, data_dir, "ratings"),
    )
    prefetched = watch_table.prefetch_initial_watches(
        store, read_table(spark, data_dir, "rating_changes"), [1, 2]
    )
    actual = {
        batch_no: sorted(df.select("user_id", "movie_id").collect())
        for batch_no, df in prefetched.items()
    }
    assert actual == ({1: [(1, 1), (1, 2)], 2: [(2, 1)]} if shared else {})


def test_lookup_of_few_users_scans_small_fraction_of_history(spark):
    columns = (
        "id AS line_no",
        "id * 7919 % 50000 AS user_id",
        "id AS movie_id",
        "3d AS rating",
        "id AS rated_at",
    )
    store = Store(spark)
    users = range(7, 50_000, 4000)
    store.once(
        "start",
        watch_table.initialize_watches,
        store,
        spark.range(500_000).selectExpr(*columns),
    )
    key_filter = build_key_filter(
        materialize_with_size(make_watches_df(spark, dict.fromkeys(users, [1]))),
        ["user_id"],
    )
    history_df = store.read(watch_table.STARTING_WATCHES, only=key_filter)
    with support.settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert len(history_df.collect()) == 10 * len(users)
    scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 500_000 / 20


def test_lookup_of_thousands_of_users_scans_about_one_page_per_user(spark):
    columns = (
        "id div 10 AS user_id",
        "id % 10 AS movie_id",
        "3d AS rating",
        "1L AS rated_at",
    )
    store = Store(spark)
    users = range(7, 1_000_000, 200)
    num_rows = 10_000_000
    store.once(
        "start",
        store.replace,
        watch_table.STARTING_WATCHES,
        spark.range(num_rows).selectExpr(*columns),
    )
    key_filter = build_key_filter(
        materialize_with_size(make_watches_df(spark, dict.fromkeys(users, [1]))),
        ["user_id"],
    )
    history_df = store.read(watch_table.STARTING_WATCHES, only=key_filter)
    with support.settings(
        spark, {"spark.sql.adaptive.enabled": False}
    ), lookups.lookup_settings(spark):
        assert len(history_df.collect()) == 10 * len(users) == 50_000
    scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numOutputRows").value()
        < 1.2 * store_module.PAGE_ROWS * len(users)
        < num_rows / 12
    )
    assert all(spark.conf.get(key, None) is None for key in lookups.LOOKUP_SETTINGS)


@pytest.mark.parametrize("limit", [0, 1000])
def test_key_filter_returns_same_rows_with_or_without_user_id_pushdown(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(lookups, "MAX_NAMED_USERS", limit)
    all_users = [-(2**63), *range(-50, 49), 2**63 - 1]
    history_df = make_watches_df(spark, dict.fromkeys(all_users, [1]))
    for users in (all_users[::2], []):
        filtered_df = build_key_filter(
            materialize_with_size(make_watches_df(spark, dict.fromkeys(users, [1]))),
            ["user_id"],
        )(history_df)
        assert_rows_equal(filtered_df, ((user, 1) for user in users))
