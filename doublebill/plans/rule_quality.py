"""Jobs that evaluate the quality of mined pairs and association rules."""

from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    try_divide,
    when,
)

from doublebill import operators as ops
from doublebill.functions import measures
from doublebill.functions.numbers import integer_divide
from doublebill.plans import shared_sql as sql
from doublebill.plans.inputs import (
    load_all_frequent_pairs,
    load_all_watches,
    read_movies_and_ratings,
)
from doublebill.scratch import lookup, materialize, materialize_with_size
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments
from doublebill.sources.data_folder import read_table
from doublebill.sources.tables import create_small_dataframe

# Critical value for the G-test of independence at p = 0.001.
MIN_G_SCORE = 10.83


@validate_arguments
def rule_measures(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add lift, leverage and conviction to each rule, to separate real association from consequent popularity.

    ``mutual`` is true if the reverse rule also meets ``min_confidence``.
    """
    watches = load_all_watches(spark, data_dir)
    num_users = ops.count_users(watches)
    mined_pairs = ops.mine_pairs(watches, min_support)
    rules = ops.confident_rules(mined_pairs.scored(), min_confidence)
    confidence = col("confidence")
    pair_support = col("pair_support")
    antecedent_support = col("antecedent_support")
    consequent_support = col("consequent_support")
    return ops.with_film_values(
        rules, mined_pairs.films.lookup, "support", consequent_support="consequent"
    ).select(
        *ops.RULE,
        confidence,
        pair_support,
        measures.lift(confidence, consequent_support, num_users).alias("lift"),
        measures.leverage(
            pair_support, antecedent_support, consequent_support, num_users
        ).alias("leverage"),
        measures.conviction(confidence, consequent_support, num_users).alias(
            "conviction"
        ),
        (pair_support / consequent_support >= min_confidence).alias("mutual"),
    )


RULE_MEASURES_SQL = f"""
WITH {sql.WATCHES}, {sql.USER_COUNT}
SELECT antecedent, consequent, confidence, pair_support, confidence / (consequent_support / n) AS lift,
       pair_support / n - (antecedent_support / n) * (consequent_support / n) AS leverage,
       (1 - consequent_support / n) / nullif(1 - confidence, 0) AS conviction,
       pair_support / consequent_support >= 0.7::DOUBLE AS mutual
FROM {sql.scored()}, population WHERE confidence >= 0.7::DOUBLE"""


@validate_arguments
def rule_confidence_bounds(
    spark: SparkSession,
    data_dir: str,
    risk: float = 0.05,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add a Wilson score interval for each rule's confidence, to flag rules that may meet the threshold by chance.

    ``risk`` is the significance level (alpha). ``firm`` is true if the lower bound also meets ``min_confidence``.
    """
    rules = ops.confident_rules(
        load_all_frequent_pairs(spark, data_dir, min_support).scored(), min_confidence
    )
    z = NormalDist().inv_cdf(1 - risk / 2)
    low, high = measures.wilson_interval(
        col("pair_support"), col("antecedent_support"), z
    )
    return rules.withColumns(
        {"confidence_low": low, "confidence_high": high, "firm": low >= min_confidence}
    )


RULE_CONFIDENCE_BOUNDS_SQL = f"""
WITH {sql.WATCHES},
intervals AS (
  SELECT *, 1.959963984540054::DOUBLE ** 2 / antecedent_support AS t, (confidence + t / 2) / (1 + t) AS centre,
         sqrt(confidence * (1 - confidence) * t + t * t / 4) / (1 + t) AS margin
  FROM {sql.scored()} WHERE confidence >= 0.7::DOUBLE)
SELECT antecedent, consequent, confidence, pair_support, antecedent_support, centre - margin AS confidence_low,
       centre + margin AS confidence_high, centre - margin >= 0.7::DOUBLE AS firm
FROM intervals"""


@validate_arguments
def significant_pairs(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_g_score: float = MIN_G_SCORE,
) -> DataFrame:
    """Find pairs of frequent films that co-occur significantly more often than expected, using a G-test."""
    watches = load_all_watches(spark, data_dir)
    num_users = ops.count_users(watches)
    pair_support = col("pair_support")
    support_a = col("support_a")
    support_b = col("support_b")
    pairs = ops.mine_pairs(watches, min_support).with_supports()
    return pairs.select(
        *ops.PAIR,
        pair_support,
        measures.expected_overlap(support_a, support_b, num_users).alias("expected"),
        measures.g_score(pair_support, support_a, support_b, num_users).alias(
            "g_score"
        ),
    ).filter((pair_support > col("expected")) & (col("g_score") >= min_g_score))


SIGNIFICANT_PAIRS_SQL = f"""
WITH {sql.WATCHES}, {sql.USER_COUNT},
counts AS (
  SELECT antecedent AS movie_a, consequent AS movie_b, pair_support AS s, antecedent_support AS a,
         consequent_support AS b, n
  FROM {sql.scored()}, population WHERE antecedent < consequent),
cells AS (
  SELECT *, unnest([s, a - s, b - s, n - a - b + s]) AS observed,
         unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS by_chance
  FROM counts)
SELECT movie_a, movie_b, s AS pair_support, a * b / n AS expected,
       2 * sum(observed * ln(observed / by_chance)) AS g_score
FROM cells WHERE observed > 0 AND s > a * b / n GROUP BY ALL HAVING g_score >= 10.83"""


@validate_arguments
def avoided_pairs(
    spark: SparkSession,
    data_dir: str,
    min_expected: float = 5.0,
    max_ratio: float = 0.5,
) -> DataFrame:
    """Find negatively associated film pairs, including pairs that never co-occur.

    A pair qualifies if its expected support under independence is at least ``min_expected`` and its
    observed-to-expected ratio is at most ``max_ratio``.
    """
    watches = load_all_watches(spark, data_dir)
    num_users = ops.count_users(watches)
    supports = materialize(ops.item_support(watches))
    max_support = supports.agg(F.max("support")).first()[0] or 0
    candidates = supports.filter(
        measures.expected_overlap(col("support"), lit(max_support), num_users)
        >= min_expected
    )
    mined_pairs = ops.pairs_among(watches, candidates)
    expected = measures.expected_overlap(col("support_a"), col("support_b"), num_users)
    observed_pairs = (
        mined_pairs.with_supports()
        .filter(expected >= min_expected)
        .select(*ops.PAIR, "pair_support")
    )
    return (
        ops.pairs_with_product(mined_pairs.films.table, min_expected * num_users)
        .filter(expected >= min_expected)
        .join(observed_pairs, ops.PAIR, "left")
        .select(
            *ops.PAIR,
            coalesce("pair_support", lit(0)).alias("pair_support"),
            expected.alias("expected"),
        )
        .filter(col("pair_support") <= col("expected") * max_ratio)
    )


AVOIDED_PAIRS_SQL = f"""
WITH {sql.WATCHES}, {sql.USER_COUNT}, {sql.SUPPORTS},
likely AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.support * b.support / n AS expected
  FROM supports a, supports b, population WHERE a.movie_id < b.movie_id AND expected >= 5)
SELECT movie_a, movie_b, coalesce(p.pair_support, 0) AS pair_support, expected
FROM likely LEFT JOIN {sql.pairs()} p USING (movie_a, movie_b) WHERE coalesce(p.pair_support, 0) <= expected / 2"""


@validate_arguments
def rating_correlation(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_raters: int = 20,
) -> DataFrame:
    """Compute the Pearson correlation of ratings for each film pair, over the users who rated both films.

    ``correlation`` is null if either film's ratings have zero variance among those users.
    """
    latest_ratings = materialize(
        ops.current_ratings(read_table(spark, data_dir, "ratings")).drop("line_no")
    )
    films = materialize_with_size(
        ops.frequent_items(
            ops.item_support(latest_ratings), max(min_support, min_raters)
        )
    )
    filtered_ratings = ops.restrict_to_items(latest_ratings, films.lookup)
    filtered_ratings = ops.with_film_values(
        filtered_ratings, films.lookup, "support", viewers="movie_id"
    )
    rating_pairs = ops.basket_pairs(filtered_ratings, carry="rating", meet_at="viewers")
    correlation = measures.pearson(col("rating_a"), col("rating_b"))
    pair_stats = rating_pairs.groupBy(*ops.PAIR).agg(
        count("*").alias("raters"), correlation.alias("correlation")
    )
    return pair_stats.filter(col("raters") >= min_raters)


RATING_CORRELATION_SQL = f"""
WITH {sql.CURRENT_RATINGS},
frequent AS (SELECT * FROM current_ratings QUALIFY count(*) OVER (PARTITION BY movie_id) >= 100)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS raters,
       CASE WHEN count(DISTINCT a.rating) > 1 AND count(DISTINCT b.rating) > 1 THEN corr(a.rating, b.rating) END
         AS correlation
FROM frequent a JOIN frequent b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL HAVING raters >= 20"""


@validate_arguments
def threshold_grid(
    spark: SparkSession,
    data_dir: str,
    min_supports: Sequence[int] = (25, 100, 400, 1600),
    min_confidence_pcts: Sequence[int] = (50, 60, 70, 80, 90),
) -> DataFrame:
    """Count frequent films, rules and users reached for each combination of support and confidence thresholds.

    Pairs are counted once, at the lowest thresholds. A user is reached if they watched a rule's antecedent.
    """
    supports = sorted(set(min_supports))
    confidence_pcts = sorted(set(min_confidence_pcts))
    grid = [(support, pct) for support in supports for pct in confidence_pcts]
    watches = load_all_watches(spark, data_dir)
    mined_pairs = ops.mine_pairs(watches, supports[0])
    scored = ops.with_film_values(
        mined_pairs.scored(),
        mined_pairs.films.lookup,
        "support",
        consequent_support="consequent",
    )
    rules = materialize(
        scored.select(
            col("antecedent").alias("movie_id"),
            least("antecedent_support", "consequent_support").alias("support"),
            integer_divide(col("pair_support") * 100, col("antecedent_support")).alias(
                "percent"
            ),
        ).filter(col("percent") >= confidence_pcts[0])
    )
    max_pct_cols = {support: f"best_at_{support}" for support in supports}
    max_pct_by_film = rules.groupBy("movie_id").agg(
        *(
            F.max(when(col("support") >= support, col("percent"))).alias(name)
            for support, name in max_pct_cols.items()
        )
    )
    matched = watches.join(lookup(max_pct_by_film), "movie_id")
    max_pct_by_user = matched.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in max_pct_cols.values())
    )

    def count_per_setting(
        df: DataFrame, predicate: Callable[[int, int], Column]
    ) -> list[int]:
        return df.agg(
            array(*(count_if(predicate(*thresholds)) for thresholds in grid))
        ).first()[0]

    grid_counts = zip(
        count_per_setting(
            mined_pairs.films.table, lambda support, _: col("support") >= support
        ),
        count_per_setting(
            rules,
            lambda support, pct: (col("support") >= support) & (col("percent") >= pct),
        ),
        count_per_setting(
            max_pct_by_user, lambda support, pct: col(max_pct_cols[support]) >= pct
        ),
    )
    return create_small_dataframe(
        spark,
        (thresholds + counts for thresholds, counts in zip(grid, grid_counts)),
        "min_support long, min_confidence_pct long, frequent_films long, rules long, users_reached long",
    )


THRESHOLD_GRID_SQL = f"""
WITH {sql.WATCHES}, {sql.SUPPORTS},
grid AS (
  SELECT s::BIGINT AS min_support, c::BIGINT AS min_confidence_pct
  FROM unnest([25, 100, 400, 1600]) a(s), unnest([50, 60, 70, 80, 90]) b(c)),
passed AS (
  SELECT min_support AS s, min_confidence_pct AS c, antecedent FROM grid JOIN {sql.scored(min_support=25)}
  ON least(antecedent_support, consequent_support) >= min_support
     AND pair_support * 100 >= min_confidence_pct * antecedent_support)
SELECT *, (SELECT count(*) FROM supports WHERE support >= min_support) AS frequent_films,
  (SELECT count(*) FROM passed WHERE s = min_support AND c = min_confidence_pct) AS rules,
  (SELECT count(DISTINCT user_id) FROM passed JOIN watches ON movie_id = antecedent
   WHERE s = min_support AND c = min_confidence_pct) AS users_reached
FROM grid"""


@validate_arguments
def cohort_rule_stability(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Compare the rules mined from the first eighth, quarter and half of users with those mined from all users.

    ``max_gap`` is the maximum absolute confidence difference over rules found in both the cohort and the full dataset.
    """
    ratings = read_table(spark, data_dir, "ratings")
    users = ops.with_position(ops.user_arrivals(ratings), ["line_no"], "tier").drop(
        "line_no"
    )
    total_users = users.count()
    cohorts = [(eighths, total_users * eighths // 8) for eighths in (1, 2, 4, 8)]
    watches = materialize(ops.distinct_watches(ratings).join(users, "user_id"))
    rules = materialize(
        ops.nested_cohort_rules(
            watches, [size for _, size in cohorts], min_support, min_confidence
        )
    )
    baseline = rules.filter(col("num_users") == total_users).select(
        *ops.RULE, col("confidence").alias("overall")
    )
    cohort_stats = (
        rules.join(baseline, ops.RULE, "left")
        .groupBy(col("num_users").alias("users"))
        .agg(
            count("*").alias("rules"),
            count("overall").alias("shared_rules"),
            F.max(F.abs(col("confidence") - col("overall"))).alias("max_gap"),
        )
    )
    report = create_small_dataframe(spark, cohorts, "eighths long, users long").join(
        cohort_stats, "users", "left"
    )
    return report.fillna(0, ["rules", "shared_rules"]).select(
        "eighths", "users", "rules", "shared_rules", "max_gap"
    )


def _cohort_fraction_rules_sql(eighths: int) -> str:
    watches = f"(SELECT * FROM watches JOIN places USING (user_id), population WHERE place <= n * {eighths} // 8)"
    return f"SELECT {eighths} AS eighths, * FROM {sql.rules(watches)}"


COHORT_RULE_STABILITY_SQL = f"""
WITH {sql.WATCHES}, {sql.USER_COUNT},
places AS (SELECT user_id, row_number() OVER (ORDER BY min(line_no)) AS place FROM identified GROUP BY user_id),
mined AS ({" UNION ALL ".join(map(_cohort_fraction_rules_sql, (1, 2, 4, 8)))}),
cohorts AS (SELECT e::BIGINT AS eighths, n * e // 8 AS users FROM unnest([1, 2, 4, 8]) t(e), population)
SELECT c.eighths, users, count(m.confidence) AS rules, count(w.confidence) AS shared_rules,
       max(abs(m.confidence - w.confidence)) AS max_gap
FROM cohorts c LEFT JOIN mined m ON m.eighths = c.eighths
LEFT JOIN mined w ON w.eighths = 8 AND w.antecedent = m.antecedent AND w.consequent = m.consequent
GROUP BY ALL"""


@validate_arguments
def rule_holdout_check(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Compare each rule's training confidence with its confidence on held-out users.

    Users whose ID is divisible by ``folds`` form the test set; rules are mined from the remaining users.
    """
    watches = load_all_watches(spark, data_dir).withColumn(
        "held_out", col("user_id") % folds == 0
    )
    splits = {"training": ~col("held_out"), "test": col("held_out")}
    viewers = col("viewers")
    pair_support = col("shared")
    counts = ops.segment_counts(
        watches, "held_out", splits, viewers["training"] >= min_support
    )
    rule_stats = counts.filter(pair_support["training"] > 0).select(
        *ops.RULE,
        try_divide(pair_support["training"], viewers["training"]).alias("confidence"),
        pair_support["training"].alias("pair_support"),
        viewers["test"].alias("test_viewers"),
        pair_support["test"].alias("test_pair_support"),
        try_divide(pair_support["test"], viewers["test"]).alias("test_confidence"),
    )
    return ops.confident_rules(rule_stats, min_confidence)


RULE_HOLDOUT_CHECK_SQL = f"""
WITH {sql.WATCHES},
training AS (SELECT * FROM watches WHERE user_id % 5 <> 0), test AS (SELECT * FROM watches WHERE user_id % 5 = 0)
SELECT r.*, count(a.user_id) AS test_viewers, count(b.user_id) AS test_pair_support,
       count(b.user_id) / nullif(count(a.user_id), 0) AS test_confidence
FROM {sql.rules("training")} r LEFT JOIN test a ON a.movie_id = antecedent
LEFT JOIN test b ON b.user_id = a.user_id AND b.movie_id = consequent GROUP BY ALL"""


@validate_arguments
def rules_by_viewer_activity(
    spark: SparkSession,
    data_dir: str,
    light_up_to: int = 5,
    regular_up_to: int = 20,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Segment rule confidence by light, regular and heavy viewers, to detect rules driven only by heavy viewers."""
    watches = load_all_watches(spark, data_dir)
    basket_size = col("basket_size")
    viewers = col("viewers")
    pair_support = col("shared")
    segments = {
        "all": lit(True),
        "light": basket_size <= light_up_to,
        "regular": (basket_size > light_up_to) & (basket_size <= regular_up_to),
        "heavy": basket_size > max(light_up_to, regular_up_to),
    }
    with_basket_size = materialize(watches.join(ops.basket_sizes(watches), "user_id"))
    counts = ops.segment_counts(
        with_basket_size, "basket_size", segments, viewers["all"] >= min_support
    )
    rules = ops.confident_rules(
        counts.withColumn("confidence", pair_support["all"] / viewers["all"]),
        min_confidence,
    )
    return (
        rules.select(
            *ops.RULE, explode(viewers).alias("activity", "viewers"), pair_support
        )
        .filter((col("activity") != "all") & (viewers > 0))
        .select(
            *ops.RULE,
            "activity",
            viewers,
            pair_support[col("activity")].alias("shared_viewers"),
        )
        .withColumn("group_confidence", col("shared_viewers") / viewers)
    )


RULES_BY_VIEWER_ACTIVITY_SQL = f"""
WITH {sql.WATCHES},
activities AS (
  SELECT user_id, CASE WHEN count(*) <= 5 THEN 'light' WHEN count(*) <= 20 THEN 'regular' ELSE 'heavy' END AS activity
  FROM watches GROUP BY user_id)
SELECT antecedent, consequent, activity, count(*) AS viewers, count(b.user_id) AS shared_viewers,
       count(b.user_id) / count(*) AS group_confidence
FROM {sql.rules()} JOIN watches a ON a.movie_id = antecedent JOIN activities USING (user_id)
LEFT JOIN watches b ON b.user_id = a.user_id AND b.movie_id = consequent GROUP BY ALL"""


@validate_arguments
def co_watch_drivers(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Aggregate co-watch and rule counts by number of shared genres and release gap in decades.

    Includes all pairs of frequent catalogue films, even those that never co-occur. A ``lift`` above 1 means that the
    group's pairs co-occur more often than expected under independence.
    """
    movies, ratings = read_movies_and_ratings(spark, data_dir)
    watches, _ = ops.load_watches(movies, ratings, num_movies=None)
    mined_pairs = ops.mine_pairs(watches, min_support)
    return ops.co_watching_by_likeness(
        mined_pairs, movies, ops.count_users(watches), min_confidence
    )


CO_WATCH_DRIVERS_SQL = f"""
WITH {sql.CATALOGUE_WATCHES}, {sql.SUPPORTS}, {sql.USER_COUNT},
films AS (
  SELECT movie_id, support, try_cast(regexp_extract(title, '[(]([0-9]{{4}})[)] *$', 1) AS BIGINT) AS year,
         [lower(trim(g, ' ')) FOR g IN string_split(coalesce(genres, ''), '|') IF trim(g, ' ') <> ''] AS names
  FROM supports JOIN catalogue USING (movie_id) WHERE support >= 100),
observed AS {sql.pairs(min_support=100)}
SELECT len(list_intersect(a.names, b.names)) AS shared_genres,
       coalesce(abs(a.year - b.year) // 10, -1) AS decades_apart,
       count(*) AS pairs, coalesce(sum(pair_support), 0)::BIGINT AS co_watches,
       sum(a.support * b.support / n) AS expected, co_watches / expected AS lift,
       count(*) FILTER (pair_support / a.support >= 0.7::DOUBLE)
         + count(*) FILTER (pair_support / b.support >= 0.7::DOUBLE) AS rules
FROM films a JOIN films b ON a.movie_id < b.movie_id
LEFT JOIN observed ON movie_a = a.movie_id AND movie_b = b.movie_id, population
GROUP BY shared_genres, decades_apart"""


@validate_arguments
def rule_confounders(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Find the strongest confounding film for each rule, to distinguish direct from indirect associations.

    A ``residual_lift`` near 1 means that both films' association with ``via_movie`` explains their co-occurrence.
    """
    watches = load_all_watches(spark, data_dir)
    return ops.strongest_confounders(
        ops.mine_pairs(watches, min_support), ops.count_users(watches), min_confidence
    )


RULE_CONFOUNDERS_SQL = f"""
WITH {sql.WATCHES}, {sql.USER_COUNT}, {sql.SUPPORTS}, scored AS {sql.scored()},
rules AS (FROM scored WHERE confidence >= 0.7::DOUBLE),
thirds AS (
  SELECT r.antecedent, r.consequent, movie_id AS via_movie,
         coalesce(a.pair_support, 0) AS with_a, coalesce(b.pair_support, 0) AS with_b,
         with_a * with_b / support
           + (r.antecedent_support - with_a) * (r.consequent_support - with_b) / greatest(n - support, 1) AS expected
  FROM rules r JOIN supports ON support >= 100 AND movie_id NOT IN (r.antecedent, r.consequent)
  LEFT JOIN scored a ON a.antecedent = r.antecedent AND a.consequent = movie_id
  LEFT JOIN scored b ON b.antecedent = r.consequent AND b.consequent = movie_id, population
  QUALIFY row_number() OVER (PARTITION BY r.antecedent, r.consequent ORDER BY round(expected, 9) DESC, movie_id) = 1)
SELECT antecedent, consequent, confidence, pair_support, via_movie, expected, pair_support / expected AS residual_lift
FROM rules LEFT JOIN thirds USING (antecedent, consequent)"""
