"""Jobs that publish versioned mining runs to a results directory and read them back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doublebill import operators as ops
from doublebill.plans import shared_sql as sql
from doublebill.plans.inputs import read_movies_and_ratings
from doublebill.scratch import scratch_step
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments
from doublebill.sources.results import TITLED_RULES
from doublebill.sources.runs import RunStore

# Thresholds for the default series of runs: baseline, lower support and higher confidence.
SUPPORTS = (100, 25, 100)
CONFIDENCES = (0.7, 0.7, 0.8)


@validate_arguments
def publish_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    num_movies: int | None = None,
    num_users: int | None = None,
) -> DataFrame:
    """Mine rules with film titles and publish them as the latest run in a new or existing results directory.

    Rules are written as Parquet to ``<output>/runs/<number>/rules``; earlier runs are unchanged. Empty titles are null.
    """
    store = RunStore(spark, output)
    settings = {"min_support": min_support, "min_confidence": min_confidence}
    settings |= {"num_movies": num_movies, "num_users": num_users}
    with scratch_step(spark):
        rules = ops.mine_rules(*read_movies_and_ratings(spark, data_dir), **settings)
        return store.rules(store.publish(rules.replace("", None), settings))


def _run_sql(min_support: int, min_confidence: float) -> str:
    rules_sql = f"""(
  SELECT antecedent, consequent, confidence, pair_support
  FROM {sql.scored(min_support=min_support)} WHERE confidence >= {min_confidence}::DOUBLE)"""
    return f"""(
  SELECT * REPLACE (nullif(antecedent_title, '') AS antecedent_title, nullif(consequent_title, '') AS consequent_title)
  FROM {sql.with_titles(rules_sql)})"""


PUBLISH_RUN_SQL = (
    f"WITH {sql.CATALOGUE_WATCHES} FROM {_run_sql(MIN_SUPPORT, MIN_CONFIDENCE)}"
)


@validate_arguments
def rerun_with_settings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_supports: Sequence[int] = SUPPORTS,
    min_confidences: Sequence[float] = CONFIDENCES,
) -> DataFrame:
    """Publish one run per threshold pair, in order, and return the rules of all runs in the results directory."""
    if len(min_supports) != len(min_confidences):
        raise ValueError("min_supports and min_confidences must be equally many")
    store = RunStore(spark, output)
    for min_support, min_confidence in zip(min_supports, min_confidences):
        publish_run(spark, data_dir, store.folder, min_support, min_confidence)
    return store.all_rules().select(
        "run_no", "min_support", "min_confidence", *TITLED_RULES.columns, "is_current"
    )


RERUN_WITH_SETTINGS_SQL = f"WITH {sql.CATALOGUE_WATCHES}" + " UNION ALL".join(
    f"""
SELECT {run_no}::BIGINT AS run_no, {support}::BIGINT AS min_support, {confidence}::DOUBLE AS min_confidence, *,
       {run_no == len(SUPPORTS)} AS is_current
FROM {_run_sql(support, confidence)}"""
    for run_no, (support, confidence) in enumerate(zip(SUPPORTS, CONFIDENCES), 1)
)


def read_run(
    spark: SparkSession, results_dir: str, run_no: int | None = None
) -> DataFrame:
    """Read the rules of run ``run_no`` from a results directory, defaulting to the current run."""
    return RunStore(spark, results_dir).rules(run_no)


def list_runs(spark: SparkSession, results_dir: str) -> DataFrame:
    """List the completed runs in a results directory with their settings."""
    return RunStore(spark, results_dir).ledger()
