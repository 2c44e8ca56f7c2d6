"""Rule-based recommendations and hit-rate evaluation against each user's held-out movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    try_divide,
)

from doublebill.operators.cohort import restrict_to_items
from doublebill.operators.pairs import item_support
from doublebill.operators.ranking import top_per_group, with_position
from doublebill.operators.rules import RULE
from doublebill.operators.watches import WATCH, Holdout
from doublebill.scratch import MaterializedTable, lookup
from doublebill.settings import validate_arguments


@validate_arguments
def suggest(watches: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` unseen movies, with ``score`` and ``because_of`` from the top-confidence rule."""
    rule_lookup = lookup(rules.select(*RULE, "confidence")).toDF(
        "because_of", "movie_id", "score"
    )
    candidates = watches.select("user_id", col("movie_id").alias("because_of")).join(
        rule_lookup, "because_of"
    )
    unseen = candidates.join(
        restrict_to_items(watches, rule_lookup), WATCH, "left_anti"
    )
    best_antecedent = min_by("because_of", struct(-col("score"), "because_of"))
    scored = unseen.groupBy(*WATCH).agg(
        F.max("score").alias("score"), best_antecedent.alias("because_of")
    )
    ranked = top_per_group(scored, "user_id", [desc("score"), "movie_id"], k)
    return ranked.select("user_id", "rank", "movie_id", "score", "because_of")


def popularity_chart(watches: DataFrame) -> DataFrame:
    """Rank movies by descending ``support``, with the 0-based rank in ``place``."""
    return with_position(item_support(watches), [desc("support"), "movie_id"], "place")


def hit_rate(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return one row of metrics: users ``tested``, users ``served`` any movie, held-out ``hits`` and ``hit_rate``."""
    joined = held_out.join(
        recommendations.select("user_id", col("movie_id").alias("offer")),
        "user_id",
        "left",
    )
    return _aggregate_hit_metrics(
        joined.groupBy("user_id").agg(
            (count("offer") > 0).alias("served"),
            bool_or(col("offer") == col("movie_id")).alias("hit"),
        )
    )


@validate_arguments
def popularity_hit_rate(
    holdout: Holdout, chart: MaterializedTable, k: int
) -> DataFrame:
    """Compute the :func:`hit_rate` of a baseline that recommends each user's ``k`` most popular unseen movies.

    Recommendation lists are never built: the held-out movie is a hit if fewer than ``k`` unseen movies outrank it.
    """
    targets = holdout.held_out.join(chart.lookup, "movie_id", "left").select(
        "user_id", col("place").alias("target")
    )
    seen = holdout.training.join(chart.lookup, "movie_id").join(targets, "user_id")
    unseen_above = col("target") - count_if(col("place") < col("target"))
    outcomes = (count("*") < chart.rows).alias("served"), (unseen_above < k).alias(
        "hit"
    )
    return _aggregate_hit_metrics(seen.groupBy("user_id", "target").agg(*outcomes))


def _aggregate_hit_metrics(user_outcomes: DataFrame) -> DataFrame:
    tested, hits = count("*"), count_if("hit")
    return user_outcomes.agg(
        tested.alias("tested"),
        count_if("served").alias("served"),
        hits.alias("hits"),
        try_divide(hits, tested).alias("hit_rate"),
    )
