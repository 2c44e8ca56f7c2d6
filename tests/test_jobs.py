"""Test every job that reads a data directory, comparing it with its reference SQL where available."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from doublebill import plans
from doublebill.scratch import materialize
from tests.support import (
    assert_matches_sql,
    validate_physical_plan,
    data_folder,
    write_tables,
)


def get_required_params(job):
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


JOBS = {name: getattr(plans, name) for name in plans.__all__}
JOBS = {
    name: job for name, job in JOBS.items() if get_required_params(job) == ["data_dir"]
}
SQL = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}
CASES = [
    (name, tables)
    for name in JOBS
    for tables in ("sample", "odd", "empty")
    if SQL[name] or tables == "empty"
]

BAD_SETTINGS = [
    ("min_support", -1),
    ("min_confidence", 1.01),
    ("min_confidence", -0.1),
    ("min_confidence", float("nan")),
    ("num_users", -1),
    ("num_movies", -1),
    ("sizes", [10, -1]),
    ("formats", ["csv", "xml"]),
    ("min_jaccard", 1.5),
    ("min_share", 2),
]


def run_and_compare(spark, name, data_dir, tables):
    result_df = JOBS[name](spark, data_dir)
    if SQL[name]:
        assert_matches_sql(result_df, SQL[name], data_dir, may_be_empty=tables != "odd")
    else:
        assert result_df.collect() == []
    return result_df


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir, empty_dir):
    """Yield a future per selected case. Cases run concurrently because such small tables leave most cores idle."""
    data_dirs = {"sample": data_folder("sf0.001"), "odd": odd_dir, "empty": empty_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_and_compare, spark, data_dir=data_dirs[case["tables"]], **case
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_result_is_correct_without_cross_joins_or_row_wise_python(runs, name, tables):
    validate_physical_plan(runs[name, tables].result())


def test_cross_join_is_detected_on_materialization(spark):
    with pytest.raises(AssertionError, match="the plan has a"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_ratings_scan_uses_column_pruning_and_predicate_pushdown(
    spark, odd_dir, capsys
):
    plans.distinct_watches(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id)]" in plan


def test_rules_are_unaffected_by_duplicates_and_row_order(
    spark, odd_tables, odd_dir, tmp_path
):
    ratings = odd_tables["ratings"]
    duplicates = [(10**9 + line_no, *rating) for line_no, *rating in ratings[::2]]
    data_dir = write_tables(
        tmp_path, movies=odd_tables["movies"][::-1], ratings=duplicates + ratings[::-1]
    )
    assert_matches_sql(plans.mine_rules(spark, data_dir), SQL["mine_rules"], odd_dir)


@pytest.mark.parametrize("name", plans.__all__)
def test_rejects_invalid_settings_before_reading(spark, name):
    job = getattr(plans, name)
    paths = ["no-such-folder"] * len(get_required_params(job))
    for setting, value in BAD_SETTINGS:
        if setting in inspect.signature(job).parameters:
            with pytest.raises(ValueError, match=setting):
                job(spark, *paths, **{setting: value})
