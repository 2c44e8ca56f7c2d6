"""Temporal analysis of watches: sessionization, movie transitions, and the lag between a rule's two movies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lead,
    least,
    posexplode,
    sort_array,
    when,
)

from doublebill.functions.numbers import integer_divide
from doublebill.operators.cohort import restrict_to_items, restrict_to_users
from doublebill.operators.pairs import CHUNK_SIZE, HARMLESS_CHUNKS, PAIR, basket_pairs
from doublebill.operators.rules import RULE
from doublebill.operators.watches import WATCH, basket_sizes, dated
from doublebill.scratch import lookup, materialize, scaled_partition_settings, spread
from doublebill.settings import validate_arguments

SITTING_GAP = 1800
# Estimated distinct pairs per rating. Used only to size partitions; does not affect results.
PAIRS_PER_RATING = 2


def moments(ratings: DataFrame) -> DataFrame:
    """Convert timestamped ratings to zero-length intervals, the input format of :func:`join_sittings`."""
    rated_at = col("rated_at")
    return dated(ratings).select(
        *WATCH, rated_at.alias("started_at"), rated_at.alias("ended_at")
    )


@validate_arguments
def join_sittings(spans: DataFrame, gap_seconds: int = SITTING_GAP) -> DataFrame:
    """Sessionize intervals, returning each movie with its session's ``started_at`` and ``ended_at``. Movies may repeat.

    A session continues until a gap exceeds ``gap_seconds``. Intervals starting in the same time bucket of that length
    always share a session, so only one row per user and bucket is sorted, however many ratings the user has.
    That row holds the bucket's distinct movies, and the result stays partitioned by user.
    """
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    bucket = integer_divide(col("started_at"), gap_seconds + 1).alias("slot")
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = col("started_at") - F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(gap.isNull() | (gap > gap_seconds), col("started_at"))
    sessionized = (
        spans.groupBy("user_id", bucket)
        .agg(*bounds, collect_set("movie_id").alias("films"))
        .withColumn("started_at", session_start)
        .withColumn("started_at", F.max("started_at").over(user_window))
        .withColumn(
            "ended_at",
            F.max("ended_at").over(Window.partitionBy("user_id", "started_at")),
        )
    )
    return sessionized.select(
        "user_id", explode("films").alias("movie_id"), "started_at", "ended_at"
    )


@validate_arguments
def sittings(spans: DataFrame, gap_seconds: int = SITTING_GAP) -> DataFrame:
    """Return one row per session, with its distinct ``films`` in ascending order."""
    grouped = join_sittings(spans, gap_seconds).groupBy(
        "user_id", "started_at", "ended_at"
    )
    return grouped.agg(sort_array(collect_set("movie_id")).alias("films"))


@validate_arguments
def sitting_pairs(ratings: DataFrame, gap_seconds: int = SITTING_GAP) -> DataFrame:
    """Count the sessions (``sittings``) containing each movie pair, and their distinct ``users``.

    A user can repeat a pair only if both movies occur in several of their sessions. All other occurrences are grouped
    without the user id, so partial aggregation combines them before the shuffle.
    """
    repeat_user_id = when(col("recurs_a") & col("recurs_b"), col("user_id")).alias(
        "repeater"
    )
    num_users = when(col("repeater").isNull(), col("count")).otherwise(1)
    with scaled_partition_settings(
        ratings.sparkSession, PAIRS_PER_RATING * ratings.count()
    ):
        sessionized = (
            join_sittings(moments(ratings), gap_seconds)
            .select(*WATCH, "started_at")
            .distinct()
        )
        sessionized = materialize(
            sessionized.withColumn(
                "recurs", count("*").over(Window.partitionBy(*WATCH)) > 1
            )
        )
        counts = (
            basket_pairs(sessionized, ["started_at"], carry="recurs")
            .groupBy(*PAIR, repeat_user_id)
            .count()
        )
        return materialize(
            counts.groupBy(*PAIR).agg(
                F.sum("count").alias("sittings"), F.sum(num_users).alias("users")
            )
        )


@validate_arguments
def followers_within(
    timed: DataFrame, seconds: int, longest: int | None = None
) -> DataFrame:
    """Count the users (``followers``) who watch ``later_movie`` 1 to ``seconds`` seconds after ``earlier_movie``.

    Watches are shuffled once and paired using a per-user lookback window. Histories too long for one task are paired
    in tiles instead. ``longest`` is a known upper bound on history length, which can avoid the scan for such users.
    """
    skew_threshold = HARMLESS_CHUNKS * CHUNK_SIZE
    if longest is not None and longest <= skew_threshold:
        transitions = _transitions_by_order(timed, seconds)
    else:
        heavy_users = lookup(
            basket_sizes(timed).filter(col("basket_size") > skew_threshold)
        )
        transitions = _transitions_by_order(
            timed.join(heavy_users, "user_id", "left_anti"), seconds
        )
        transitions = transitions.unionByName(
            _transitions_by_time_bucket(restrict_to_users(timed, heavy_users), seconds)
        )
    return transitions.groupBy("earlier_movie", "later_movie").agg(
        count("*").alias("followers")
    )


def _transitions_by_order(timed: DataFrame, seconds: int) -> DataFrame:
    lookback = (
        Window.partitionBy("user_id").orderBy("rated_at").rangeBetween(-seconds, -1)
    )
    with_history = spread(timed, "user_id", load=timed.count()).withColumn(
        "earlier", collect_list("movie_id").over(lookback)
    )
    return with_history.select(
        explode("earlier").alias("earlier_movie"), col("movie_id").alias("later_movie")
    )


def _transitions_by_time_bucket(timed: DataFrame, seconds: int) -> DataFrame:
    """Find transitions by pairing each watch only within its own time bucket of ``seconds`` and the next."""
    bucket = integer_divide(col("rated_at"), seconds)
    replicated = timed.withColumn("period", explode(array(bucket - 1, bucket)))
    ts_a = col("rated_at_a")
    ts_b = col("rated_at_b")
    return (
        basket_pairs(replicated, ["period"], carry="rated_at")
        .filter(
            F.abs(ts_a - ts_b).between(1, seconds)
            & (integer_divide(least(ts_a, ts_b), seconds) == col("period"))
        )
        .select(
            when(ts_a < ts_b, col("movie_a"))
            .otherwise(col("movie_b"))
            .alias("earlier_movie"),
            when(ts_a < ts_b, col("movie_b"))
            .otherwise(col("movie_a"))
            .alias("later_movie"),
        )
    )


@validate_arguments
def next_films(timed: DataFrame, reach: int = 1) -> DataFrame:
    """Pair each watch with the user's next ``reach`` watches, with the number of movies ``skipped`` in between."""
    user_window = Window.partitionBy("user_id").orderBy("rated_at", "movie_id")
    next_movies = array(
        *(lead("movie_id", offset + 1).over(user_window) for offset in range(reach))
    )
    transitions = timed.select(
        col("movie_id").alias("from_movie"), next_movies.alias("ahead")
    )
    return transitions.select(
        "from_movie", posexplode("ahead").alias("skipped", "to_movie")
    ).dropna(subset="to_movie")


def rule_lags(timed: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the ``lag`` in seconds from antecedent to consequent, per rule and user who watched both movies."""
    rule_lookup = lookup(rules.select(*RULE))
    antecedents = timed.select(
        "user_id", col("movie_id").alias("antecedent"), col("rated_at").alias("since")
    )
    consequents = restrict_to_items(
        timed, rule_lookup.select(col("consequent").alias("movie_id"))
    )
    consequents = consequents.withColumnRenamed("movie_id", "consequent")
    joined = antecedents.join(rule_lookup, "antecedent").join(
        consequents, ["user_id", "consequent"]
    )
    return joined.select(*RULE, (col("rated_at") - col("since")).alias("lag"))
