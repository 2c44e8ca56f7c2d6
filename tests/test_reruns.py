"""Test rerunning jobs into the same output directory. The malformed CSV lines are synthetic test data."""

import shutil

import pytest

from doublebill import cli, files, plans
from doublebill.plans import from_files
from doublebill.plans.reruns import list_runs, read_run
from doublebill.sources.store import Store
from tests.support import (
    assert_rows_equal,
    build_ratings,
    stop,
    crash_before_commit,
    write_tables,
)

BASKETS = [(7, 2, "2,10", 2), (8, 3, "2,3,10", 3), (9, 9, "3", 1)]
PAIRS = [("Beech", "Cedar", 1), ("Beech", "Oak", 2), ("Cedar", "Oak", 1)]
BIDIRECTIONAL_RULES = [(1, 2, 1.0, 2, "Ash", None), (2, 1, 2 / 3, 2, None, "Ash")]


@pytest.fixture
def inputs(tmp_path):
    raw_dir = tmp_path / "raw"
    (raw_dir / "ratings").mkdir(parents=True)
    (raw_dir / "movies.csv").write_text(
        "movieId,title\n3,Old\n2,Beech\n10,Oak\n3,Cedar\n"
    )
    (raw_dir / "ratings" / "a.csv").write_text(
        'userId,movieId\n7,10\n8,3\n"8,2\n8,02\n8,10\n'
    )
    (raw_dir / "ratings" / "b.csv").write_text("movieId,userId\n2,7\n3,9\n3,8\n99,6\n")
    return {
        "movies_path": str(raw_dir / "movies.csv"),
        "ratings_path": str(raw_dir / "ratings"),
    }


@pytest.fixture
def data_dir(tmp_path):
    movies = [(1, 1, "Ash", None), (2, 2, "", None)]
    return write_tables(
        tmp_path / "data",
        movies=movies,
        ratings=build_ratings({1: [1, 2], 2: [1, 2], 3: [2]}),
    )


def test_prepared_baskets_are_mined_with_different_limits_without_reparsing(
    spark, inputs, tmp_path, monkeypatch
):
    output = str(tmp_path / "store")
    assert_rows_equal(
        plans.prepare_baskets_from_files(spark, output=output, **inputs), BASKETS
    )
    assert_rows_equal(
        Store(spark, output).read(from_files.REJECTED_LINES),
        [(4, "ratings/a.csv", '"8,2', "bad_shape")],
    )

    monkeypatch.setattr(type(spark.read), "text", stop)
    assert_rows_equal(
        plans.prepare_baskets_from_files(spark, output=output, **inputs), BASKETS
    )
    assert_rows_equal(
        plans.mine_pairs(spark, output, 1).select("title_a", "title_b", "pair_support"),
        PAIRS,
    )
    # After filtering to the first two movies, user 8 appears before user 7.
    rules_df = plans.mine_cohort_rules(
        spark, output, num_users=1, num_movies=2, min_support=1
    )
    assert_rows_equal(
        rules_df.select("antecedent_title", "consequent_title"),
        [("Beech", "Cedar"), ("Cedar", "Beech")],
    )


def test_changed_input_files_replace_baskets_atomically(spark, inputs, tmp_path):
    output = str(tmp_path / "store")
    plans.prepare_baskets_from_files(spark, output=output, **inputs)
    (tmp_path / "raw" / "ratings" / "a.csv").write_text("userId,movieId\n5,2\n")
    with crash_before_commit("load"):
        plans.prepare_baskets_from_files(spark, output=output, **inputs)
    assert plans.distinct_watches(spark, output).count() == 6
    updated_baskets = [(5, 2, "2", 1), (7, 4, "2", 1), (9, 5, "3", 1), (8, 6, "3", 1)]
    assert_rows_equal(
        plans.prepare_baskets_from_files(spark, output=output, **inputs),
        updated_baskets,
    )
    assert Store(spark, output).read(from_files.REJECTED_LINES).isEmpty()


def test_rerun_succeeds_with_identical_files_at_different_path(spark, inputs, tmp_path):
    output = str(tmp_path / "out")
    copy = shutil.copytree(tmp_path / "raw", tmp_path / "some where" / "else")
    plans.mine_rules_from_files(spark, output=output, min_support=2, **inputs)
    rules_df = plans.mine_rules_from_files(
        spark, f"{copy}/movies.csv", f"{copy}/ratings/*.csv", output, min_support=2
    )
    assert rules_df.count() == 2


def test_all_runs_are_retained_and_latest_is_current(spark, data_dir, tmp_path, capsys):
    output = str(tmp_path / "results")
    assert_rows_equal(
        plans.publish_run(spark, data_dir, output, 2, 0.5), BIDIRECTIONAL_RULES
    )
    result_df = plans.rerun_with_settings(
        spark, data_dir, output, [2, 2, 9], [0.5, 1, 0.5]
    )
    expected = [
        (run_no, 2, 0.5, *rule, False)
        for run_no in (1, 2)
        for rule in BIDIRECTIONAL_RULES
    ]
    assert_rows_equal(
        result_df, [*expected, (3, 2, 1.0, *BIDIRECTIONAL_RULES[0], False)]
    )
    settings = [(1, 2, 0.5), (2, 2, 0.5), (3, 2, 1.0), (4, 9, 0.5)]
    assert_rows_equal(
        list_runs(spark, output), ((*run, None, None, run[0] == 4) for run in settings)
    )
    assert read_run(spark, output).isEmpty()
    assert_rows_equal(spark.read.parquet(f"{output}/runs/1/rules"), BIDIRECTIONAL_RULES)
    cli.main(["read_run", output, "--run-no", "3"])
    assert capsys.readouterr().out.count("Ash") == 1


def test_interrupted_run_never_becomes_current_and_can_be_retried(
    spark, data_dir, tmp_path, monkeypatch
):
    output = str(tmp_path / "results")
    assert list_runs(spark, output).isEmpty()
    plans.publish_run(spark, data_dir, output, 2, 0.5)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", stop)
        plans.publish_run(spark, data_dir, output, 2, 0.5, num_users=2)
    assert_rows_equal(read_run(spark, output), BIDIRECTIONAL_RULES)
    with pytest.raises(ValueError, match="no finished run 2"):
        read_run(spark, output, 2)
    plans.publish_run(spark, data_dir, output, 2, 0.5, num_users=2)
    assert_rows_equal(read_run(spark, output).select("confidence"), [(1.0,), (1.0,)])
    assert_rows_equal(
        list_runs(spark, output).select("run_no", "num_users"), [(1, None), (2, 2)]
    )
