"""Jobs that analyse viewing behaviour over time. They use only ratings with a valid timestamp."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    map_values,
    when,
)

from doublebill import operators as ops
from doublebill.functions.times import SECONDS_PER_WEEK, utc_year
from doublebill.plans import shared_sql as sql
from doublebill.plans.inputs import load_all_timed_watches
from doublebill.scratch import lookup, materialize, materialize_with_size
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments
from doublebill.sources.data_folder import read_table

START_OF_2020 = 1_577_836_800


@validate_arguments
def yearly_rules(
    spark: SparkSession,
    data_dir: str,
    min_reach_pct: int = 2,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules separately for each calendar year to track viewing habits over time.

    A movie is frequent in a year if at least ``min_reach_pct`` percent of that year's active users rated it that year.
    """
    keys = ["rating_year"]
    ratings = ops.dated(read_table(spark, data_dir, "ratings"))
    watches = materialize(
        ratings.select(
            utc_year(col("rated_at")).alias("rating_year"), *ops.WATCH
        ).distinct()
    )
    user_counts = lookup(
        watches.groupBy(*keys).agg(count_distinct("user_id").alias("users"))
    )
    supports = ops.item_support(watches, keys).join(user_counts, keys)
    frequent = materialize_with_size(
        supports.filter(col("support") * 100 >= col("users") * min_reach_pct)
    )
    pairs = ops.pair_counts(
        watches.join(frequent.lookup, [*keys, "movie_id"], "left_semi"),
        keys,
        frequent.rows,
    )
    return ops.confident_rules(
        ops.rule_confidence(pairs, frequent.lookup, keys), min_confidence
    ).drop("antecedent_support")


YEARLY_RULES_SQL = f"""
WITH {sql.TIMED_RATINGS},
watches AS (SELECT DISTINCT year(make_timestamp(rated_at * 1000000)) AS rating_year, user_id, movie_id FROM dated),
frequent AS (
  SELECT *, count(*) OVER (PARTITION BY rating_year, movie_id) AS support FROM watches
  QUALIFY support * 50 >= count(DISTINCT user_id) OVER (PARTITION BY rating_year))
SELECT rating_year, a.movie_id AS antecedent, b.movie_id AS consequent, count(*) / a.support AS confidence,
       count(*) AS pair_support
FROM frequent a JOIN frequent b USING (rating_year, user_id) WHERE a.movie_id <> b.movie_id
GROUP BY rating_year, a.movie_id, b.movie_id, a.support HAVING confidence >= 0.7::DOUBLE"""


@validate_arguments
def rule_drift(
    spark: SparkSession,
    data_dir: str,
    split_at: int = START_OF_2020,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Compare the rules before and after ``split_at`` and label each as ``gained``, ``lost`` or ``kept``.

    Only movies that are frequent in both periods are included, so a status change reflects a change in association.
    """
    watches = load_all_timed_watches(spark, data_dir).select(
        *ops.WATCH, (col("rated_at") < split_at).alias("early")
    )
    periods = {"early": col("early"), "late": ~col("early")}
    counts = ops.segment_counts(
        watches,
        "early",
        periods,
        array_min(map_values("viewers")) >= max(min_support, 1),
    )
    confidences = {
        period: col("shared")[period] / col("viewers")[period] for period in periods
    }
    confident_early, confident_late = (
        confidence >= min_confidence for confidence in confidences.values()
    )
    status = (
        when(confident_early & confident_late, "kept")
        .when(confident_early, "lost")
        .otherwise("gained")
    )
    confidence_cols = (
        confidence.alias(f"confidence_{period}")
        for period, confidence in confidences.items()
    )
    return counts.filter(confident_early | confident_late).select(
        *ops.RULE, *confidence_cols, status.alias("status")
    )


RULE_DRIFT_SQL = f"""
WITH {sql.TIMED_WATCHES},
steady AS (
  SELECT *, rated_at < 1577836800 AS early FROM watches WINDOW film AS (PARTITION BY movie_id)
  QUALIFY count_if(early) OVER film >= 100 AND count_if(NOT early) OVER film >= 100),
compared AS (
  SELECT antecedent, consequent, coalesce(e.confidence, 0) AS confidence_early,
         coalesce(l.confidence, 0) AS confidence_late
  FROM {sql.scored("(FROM steady WHERE early)")} e
  FULL JOIN {sql.scored("(FROM steady WHERE NOT early)")} l USING (antecedent, consequent))
SELECT *, CASE WHEN confidence_early < 0.7::DOUBLE THEN 'gained' WHEN confidence_late < 0.7::DOUBLE THEN 'lost'
               ELSE 'kept' END AS status
FROM compared WHERE greatest(confidence_early, confidence_late) >= 0.7::DOUBLE"""


@validate_arguments
def rule_watch_order(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """For each rule, count users by watch order and compute the median lag from antecedent to consequent."""
    watches = load_all_timed_watches(spark, data_dir)
    lags = materialize(
        ops.rule_lags(
            watches, ops.mine_pairs(watches, min_support).rules(min_confidence)
        )
    )
    counts = lags.groupBy(*ops.RULE).agg(
        count("*").alias("pair_support"),
        count_if(col("lag") > 0).alias("antecedent_first"),
        count_if(col("lag") < 0).alias("consequent_first"),
        count_if(col("lag") == 0).alias("same_time"),
    )
    return counts.join(
        ops.lower_median(lags, ops.RULE, "lag").withColumnRenamed(
            "median", "median_lag"
        ),
        ops.RULE,
    )


RULE_WATCH_ORDER_SQL = f"""
WITH {sql.TIMED_WATCHES},
lags AS (
  SELECT antecedent, consequent, pair_support, b.rated_at - a.rated_at AS lag
  FROM {sql.rules()} JOIN watches a ON a.movie_id = antecedent
  JOIN watches b ON b.movie_id = consequent AND b.user_id = a.user_id)
SELECT antecedent, consequent, pair_support, count(*) FILTER (lag > 0) AS antecedent_first,
       count(*) FILTER (lag < 0) AS consequent_first, count(*) FILTER (lag = 0) AS same_time,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag
FROM lags GROUP BY antecedent, consequent, pair_support"""


@validate_arguments
def sitting_pairs(
    spark: SparkSession, data_dir: str, gap_seconds: int = ops.SITTING_GAP
) -> DataFrame:
    """Count movie pairs rated within the same session rather than across a user's full history."""
    return ops.sitting_pairs(read_table(spark, data_dir, "ratings"), gap_seconds)


SITTING_PAIRS_SQL = f"""
WITH {sql.SESSIONS}, seated AS (SELECT DISTINCT user_id, sitting, movie_id FROM sittings)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS sittings, count(DISTINCT user_id) AS users
FROM seated a JOIN seated b USING (user_id, sitting) WHERE a.movie_id < b.movie_id GROUP BY ALL"""


@validate_arguments
def follow_within_week(
    spark: SparkSession,
    data_dir: str,
    seconds: int = SECONDS_PER_WEEK,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Count how often one frequent movie is followed by another within ``seconds`` (seven days by default)."""
    watches = load_all_timed_watches(spark, data_dir)
    frequent = materialize_with_size(
        ops.frequent_items(ops.item_support(watches), min_support)
    )
    follow_counts = ops.followers_within(
        ops.restrict_to_items(watches, frequent.lookup), seconds, frequent.rows
    )
    with_support = ops.with_film_values(
        follow_counts, frequent.lookup, "support", viewers="earlier_movie"
    )
    return with_support.withColumn(
        "follow_share", col("followers") / col("viewers")
    ).drop("viewers")


FOLLOW_WITHIN_WEEK_SQL = f"""
WITH {sql.TIMED_WATCHES},
frequent AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS support FROM watches QUALIFY support >= 100)
SELECT a.movie_id AS earlier_movie, b.movie_id AS later_movie, count(*) AS followers,
       count(*) / a.support AS follow_share
FROM frequent a JOIN frequent b USING (user_id) WHERE b.rated_at - a.rated_at BETWEEN 1 AND 604800
GROUP BY a.movie_id, b.movie_id, a.support"""


def next_film_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutively watched movies."""
    transitions = ops.next_films(
        ops.timed_watches(read_table(spark, data_dir, "ratings"))
    )
    counts = transitions.groupBy("from_movie", "to_movie").agg(
        count("*").alias("users")
    )
    return counts.withColumn(
        "probability",
        col("users") / F.sum("users").over(Window.partitionBy("from_movie")),
    )


NEXT_FILM_TRANSITIONS_SQL = f"""
WITH {sql.TIMED_WATCHES},
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) AS place FROM watches)
SELECT a.movie_id AS from_movie, b.movie_id AS to_movie, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY a.movie_id) AS probability
FROM placed a JOIN placed b ON a.user_id = b.user_id AND a.place + 1 = b.place GROUP BY a.movie_id, b.movie_id"""


@validate_arguments
def rule_history(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Backfill each rule's validity intervals to support point-in-time lookups by day.

    Days are counted from the Unix epoch in UTC. ``from_day`` is inclusive and ``until_day`` is exclusive.
    """
    return ops.rule_spans(
        load_all_timed_watches(spark, data_dir), min_support, min_confidence
    )


RULE_HISTORY_SQL = f"""
WITH {sql.TIMED_WATCHES},
daily AS (
  SELECT user_id, movie_id, rated_at // 86400 AS day FROM watches QUALIFY count(*) OVER (PARTITION BY movie_id) >= 100),
films AS (
  SELECT movie_id, day, sum(count(*)) OVER (PARTITION BY movie_id ORDER BY day) AS support
  FROM daily GROUP BY movie_id, day),
pairs AS (
  SELECT antecedent, consequent, day, sum(count(*)) OVER (PARTITION BY antecedent, consequent ORDER BY day) AS shared
  FROM (SELECT a.movie_id AS antecedent, b.movie_id AS consequent, greatest(a.day, b.day) AS day
        FROM daily a JOIN daily b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id)
  GROUP BY antecedent, consequent, day),
states AS (
  SELECT d.*, p.shared::BIGINT AS pair_support, p.shared / a.support AS confidence,
         least(a.support, c.support) >= 100 AND confidence >= 0.7::DOUBLE AS holds
  FROM (FROM (SELECT DISTINCT antecedent, consequent FROM pairs WHERE shared >= 70), (SELECT DISTINCT day FROM daily)) d
  ASOF JOIN pairs p ON p.antecedent = d.antecedent AND p.consequent = d.consequent AND p.day <= d.day
  ASOF JOIN films a ON a.movie_id = d.antecedent AND a.day <= d.day
  ASOF JOIN films c ON c.movie_id = d.consequent AND c.day <= d.day),
turns AS (FROM states QUALIFY holds <> lag(holds, 1, false) OVER (PARTITION BY antecedent, consequent ORDER BY day))
SELECT antecedent, consequent, day AS from_day,
       lead(day) OVER (PARTITION BY antecedent, consequent ORDER BY day) AS until_day, confidence, pair_support
FROM turns QUALIFY holds"""
