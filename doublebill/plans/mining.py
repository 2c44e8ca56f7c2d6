"""Association rule mining jobs: support counts, baskets, pairs and rules, with their reports and exports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, try_divide

from doublebill import operators as ops
from doublebill.functions.numbers import choose_two
from doublebill.functions.text import join_with_commas
from doublebill.plans import shared_sql as sql
from doublebill.plans.inputs import (
    load_all_frequent_pairs,
    all_rules,
    load_all_watches,
    read_movies_and_ratings,
)
from doublebill.scratch import lookup, materialize, materialize_with_size, scratch_path
from doublebill.settings import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    NUM_MOVIES,
    NUM_USERS,
    SWEEP_SIZES,
    validate_arguments,
)
from doublebill.sources import export
from doublebill.sources.data_folder import read_table
from doublebill.sources.export import Export
from doublebill.sources.results import SWEEP_RULES, TITLED_PAIRS, TITLED_RULES
from doublebill.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)


@validate_arguments
def item_support(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Count distinct users per movie and flag the movies that meet the support threshold."""
    supports = ops.item_support(
        ops.distinct_watches(read_table(spark, data_dir, "ratings"))
    )
    return supports.withColumn("frequent", col("support") >= min_support)


ITEM_SUPPORT_SQL = f"WITH {sql.WATCHES}, {sql.SUPPORTS} SELECT *, support >= 100 AS frequent FROM supports"


@validate_arguments
def prune_baskets(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Build each user's basket for mining, with infrequent movies pruned."""
    watches = load_all_watches(spark, data_dir)
    baskets = ops.prune_baskets(
        watches, lookup(ops.frequent_items(ops.item_support(watches), min_support))
    )
    size = F.size("films").cast("long")
    return baskets.select(
        "user_id", join_with_commas("films").alias("films"), size.alias("basket_size")
    )


PRUNE_BASKETS_SQL = f"""
WITH {sql.WATCHES}, {sql.SUPPORTS}
SELECT user_id, string_agg(movie_id, ',' ORDER BY movie_id) AS films, count(*) AS basket_size
FROM watches JOIN supports USING (movie_id) WHERE support >= 100 GROUP BY ALL"""


@validate_arguments
def basket_size_profile(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Profile pruned basket sizes to show the pair volume, and the skew from heavy users, before mining.

    ``tail_share`` is the fraction of all pair occurrences that come from baskets of this size or larger.
    """
    watches = load_all_watches(spark, data_dir)
    frequent = lookup(ops.frequent_items(ops.item_support(watches), min_support))
    sizes = (
        watches.join(frequent, "movie_id", "left")
        .groupBy("user_id")
        .agg(count("support").alias("basket_size"))
    )
    histogram = sizes.groupBy("basket_size").agg(count("*").alias("users"))
    # An unpartitioned window is safe: there is one row per distinct size, fewer than sqrt(2n) + 2 for n watches.
    tail_window = Window.orderBy(desc("basket_size"))
    full_window = tail_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumn(
        "pair_occurrences", col("users") * choose_two(col("basket_size"))
    ).withColumn(
        "tail_share",
        try_divide(
            F.sum("pair_occurrences").over(tail_window),
            F.sum("pair_occurrences").over(full_window),
        ),
    )


BASKET_SIZE_PROFILE_SQL = f"""
WITH {sql.WATCHES}, {sql.SUPPORTS},
sizes AS (
  SELECT count(*) FILTER (support >= 100) AS basket_size FROM watches JOIN supports USING (movie_id) GROUP BY user_id),
profile AS (
  SELECT basket_size, count(*) AS users, count(*) * basket_size * (basket_size - 1) // 2 AS pair_occurrences
  FROM sizes GROUP BY basket_size)
SELECT *,
  sum(pair_occurrences) OVER (ORDER BY basket_size DESC) / nullif(sum(pair_occurrences) OVER (), 0) AS tail_share
FROM profile"""


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences for all movie pairs, including infrequent ones, so any threshold can be applied later."""
    return ops.pair_counts(load_all_watches(spark, data_dir))


PAIR_COUNTS_SQL = f"WITH {sql.WATCHES} SELECT * FROM {sql.pairs()}"


@validate_arguments
def mine_pairs(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    num_users: int | None = None,
    num_movies: int | None = None,
) -> DataFrame:
    """Return the support of each pair of frequent catalogue movies, with titles and a text description.

    Use ``preview_pairs`` to see the first ten rows.
    """
    watches, titles = ops.load_watches(
        *read_movies_and_ratings(spark, data_dir), num_users, num_movies
    )
    return ops.describe_pairs(
        ops.name_pairs(ops.mine_pairs(watches, min_support).pairs, titles.lookup)
    )


MINE_PAIRS_SQL = f"""
WITH {sql.CATALOGUE_WATCHES}
SELECT p.*, a.title AS title_a, b.title AS title_b,
       concat(a.title, ' & ', b.title, ' — watched together by ', pair_support, ' users') AS sentence
FROM {sql.pairs(min_support=100)} p JOIN catalogue a ON a.movie_id = movie_a JOIN catalogue b ON b.movie_id = movie_b"""


@validate_arguments
def preview_pairs(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT, n: int = 10
) -> DataFrame:
    """Return the first ``n`` rows of the pair report in a deterministic order."""
    return ops.preview(mine_pairs(spark, data_dir, min_support), ops.PAIR, n)


PREVIEW_PAIRS_SQL = f"{MINE_PAIRS_SQL} ORDER BY movie_a, movie_b LIMIT 10"


@validate_arguments
def rule_confidence(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute confidence in both directions for each pair of frequent movies, with no confidence threshold."""
    return load_all_frequent_pairs(spark, data_dir, min_support).scored()


RULE_CONFIDENCE_SQL = (
    f"WITH {sql.WATCHES} SELECT * EXCLUDE (consequent_support) FROM {sql.scored()}"
)


@validate_arguments
def confident_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules from the ratings alone, including movies that are missing from the catalogue."""
    return all_rules(spark, data_dir, min_support, min_confidence)


CONFIDENT_RULES_SQL = f"WITH {sql.WATCHES} SELECT * FROM {sql.rules()}"


@validate_arguments
def mine_cohort_rules(
    spark: SparkSession,
    data_dir: str,
    num_users: int | None = NUM_USERS,
    num_movies: int | None = NUM_MOVIES,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules, with titles, for the cohort of the first ``num_movies`` movies and ``num_users`` users."""
    return ops.mine_rules(
        *read_movies_and_ratings(spark, data_dir),
        num_users,
        num_movies,
        min_support,
        min_confidence,
    )


MINE_COHORT_RULES_SQL = (
    f"WITH {sql.COHORT_WATCHES} SELECT * FROM {sql.with_titles(sql.rules())}"
)


@validate_arguments
def mine_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    num_users: int | None = None,
    num_movies: int | None = None,
) -> DataFrame:
    """Return rules with titles and a text description, covering the full catalogue and all users by default.

    Use ``preview_rules`` to see the first ten rows.
    """
    return ops.describe_rules(
        mine_cohort_rules(
            spark, data_dir, num_users, num_movies, min_support, min_confidence
        )
    )


TITLED_RULES_SQL = (
    f"WITH {sql.CATALOGUE_WATCHES} SELECT * FROM {sql.with_titles(sql.rules())}"
)

MINE_RULES_SQL = f"""
SELECT *, concat('If a user watches ''', antecedent_title, ''', they also watch ''', consequent_title,
                 ''' with confidence ', printf('%.2f', confidence), ' (support=', pair_support, ')') AS sentence
FROM ({TITLED_RULES_SQL})"""


@validate_arguments
def preview_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    n: int = 10,
) -> DataFrame:
    """Return the first ``n`` rows of the rule report in a deterministic order."""
    return ops.preview(
        mine_rules(spark, data_dir, min_support, min_confidence), ops.RULE, n
    )


PREVIEW_RULES_SQL = f"{MINE_RULES_SQL} ORDER BY antecedent, consequent LIMIT 10"


@validate_arguments
def rule_chart_data(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    num_users: int | None = None,
    num_movies: int | None = None,
) -> DataFrame:
    """Return the top ``k`` rules by confidence, with labels for the confidence and support charts."""
    rules = mine_cohort_rules(
        spark, data_dir, num_users, num_movies, min_support, min_confidence
    )
    return ops.rule_chart_data(rules, k)


RULE_CHART_DATA_SQL = f"""
SELECT row_number() OVER (ORDER BY confidence DESC, pair_support DESC, antecedent, consequent) AS rank,
       antecedent, consequent, confidence, pair_support, concat(antecedent_title, ' → ', consequent_title) AS label
FROM ({TITLED_RULES_SQL}) QUALIFY rank <= 20"""


@validate_arguments
def cohort_sweep(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = SWEEP_SIZES,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    num_movies: int | None = NUM_MOVIES,
    output: str | None = None,
) -> DataFrame:
    """Mine rules, with titles, for several cohort sizes in one run and log the top three per size.

    The rules are written as Parquet to ``<output>/sweep``.
    """
    rules = ops.cohort_sweep(
        *read_movies_and_ratings(spark, data_dir),
        sizes,
        min_support,
        min_confidence,
        num_movies,
    )
    output = output or scratch_path(spark, "output")
    export.export_results(spark, output, {Export(SWEEP_RULES): rules})
    return report_sweep(spark, output)


def report_sweep(spark: SparkSession, output: str) -> DataFrame:
    """Read exported sweep results and log the top three rules per cohort size."""
    rules = Export(SWEEP_RULES).read(spark, output)
    top_rules = ops.describe_rules(
        ops.top_per_group(rules, "num_users", ops.strongest_first(), 3)
    )
    for size, _, description in sorted(
        top_rules.select("num_users", "rank", "sentence").collect()
    ):
        log.info("%d users: %s", size, description)
    return rules


def _cohort_rules_sql(size: int) -> str:
    watches = f"(SELECT DISTINCT user_id, movie_id FROM selected JOIN arrivals USING (user_id) WHERE place <= {size})"
    return f"SELECT {size}::BIGINT AS num_users, * FROM {sql.with_titles(sql.rules(watches))}"


COHORT_SWEEP_SQL = f"WITH {sql.USER_ARRIVALS} " + " UNION ALL ".join(
    map(_cohort_rules_sql, SWEEP_SIZES)
)


@validate_arguments
def cohort_workload(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = SWEEP_SIZES,
    min_support: int = MIN_SUPPORT,
    num_movies: int | None = NUM_MOVIES,
) -> DataFrame:
    """Show how the mining workload scales with cohort size, and where raising the limit stops adding users.

    For each size, counts the users actually selected, their watches, the frequent movies and the pairs to generate.
    """
    watches, _ = ops.load_nested_cohorts(
        *read_movies_and_ratings(spark, data_dir), sizes, num_movies
    )
    limits, keys = sorted(set(sizes)), ["num_users"]
    cohort_watches = watches.withColumn("num_users", explode(lit(limits))).filter(
        col("tier") < col("num_users")
    )
    frequent = materialize_with_size(
        ops.frequent_items(ops.item_support(cohort_watches, keys), min_support)
    )
    workload = (
        cohort_watches.join(frequent.lookup, [*keys, "movie_id"], "left")
        .groupBy(*keys, "user_id")
        .agg(count("*").alias("films"), choose_two(count("support")).alias("pairs"))
        .groupBy(*keys)
        .agg(
            count("*").alias("users"),
            F.sum("films").alias("watches"),
            F.sum("pairs").alias("pair_occurrences"),
        )
    )
    movie_counts = frequent.table.groupBy(*keys).agg(count("*").alias("frequent_films"))
    return (
        create_small_dataframe(spark, zip(limits), "num_users long")
        .join(workload, keys, "left")
        .join(movie_counts, keys, "left")
        .fillna(0)
    )


COHORT_WORKLOAD_SQL = f"""
WITH {sql.USER_ARRIVALS}, caps AS (SELECT unnest({list(SWEEP_SIZES)})::BIGINT AS num_users),
members AS (
  SELECT *, count(*) OVER (PARTITION BY cap, movie_id) >= 100 AS frequent
  FROM (SELECT DISTINCT num_users AS cap, user_id, movie_id FROM selected JOIN arrivals USING (user_id), caps
        WHERE place <= num_users))
SELECT num_users, (SELECT count(DISTINCT user_id) FROM members WHERE cap = num_users) AS users,
  (SELECT count(*) FROM members WHERE cap = num_users) AS watches,
  (SELECT count(*) FROM members a JOIN members b USING (cap, user_id, frequent)
   WHERE cap = num_users AND frequent AND a.movie_id < b.movie_id) AS pair_occurrences,
  (SELECT count(DISTINCT movie_id) FROM members WHERE cap = num_users AND frequent) AS frequent_films
FROM caps"""


@validate_arguments
def export_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    formats: Sequence[str] = ("csv", "json"),
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    num_users: int | None = None,
    num_movies: int | None = None,
) -> DataFrame:
    """Export pairs and rules, with titles, as CSV and JSON, and return the rules as read back from each format.

    Files are written to ``<output>/pairs-csv``, ``rules-csv``, ``pairs-json`` and ``rules-json``. The export is
    idempotent: writing the same results to that location again is a no-op, and different results are rejected.
    """
    watches, titles = ops.load_watches(
        *read_movies_and_ratings(spark, data_dir), num_users, num_movies
    )
    pairs, rules = ops.titled_pairs_and_rules(
        ops.mine_pairs(watches, min_support), titles.lookup, min_confidence
    )
    tables = {TITLED_PAIRS: pairs, TITLED_RULES: rules}
    output = output or scratch_path(spark, "output")
    export.export_results(
        spark,
        output,
        {Export(table, fmt): tables[table] for table in tables for fmt in formats},
    )
    return ops.labelled_union(
        "file_format",
        {fmt: Export(TITLED_RULES, fmt).read(spark, output) for fmt in formats},
    )


EXPORT_RESULTS_SQL = f"""
SELECT unnest(['csv', 'json']) AS file_format, antecedent, consequent, confidence, pair_support,
       nullif(antecedent_title, '') AS antecedent_title, nullif(consequent_title, '') AS consequent_title
FROM ({TITLED_RULES_SQL})"""


@validate_arguments
def rules_among_most_watched(
    spark: SparkSession,
    data_dir: str,
    num_movies: int = NUM_MOVIES,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules, with titles, among the top ``num_movies`` movies by support rather than by catalogue order."""
    watches, titles = ops.load_watches(
        *read_movies_and_ratings(spark, data_dir), num_movies=None
    )
    frequent = ops.frequent_items(ops.item_support(watches), min_support)
    most_watched = ops.first_n(frequent, [desc("support"), "movie_id"], num_movies)
    return ops.name_rules(
        ops.pairs_among(watches, most_watched).rules(min_confidence), titles.lookup
    )


RULES_AMONG_MOST_WATCHED_SQL = f"""
WITH {sql.CATALOGUE_WATCHES}, {sql.SUPPORTS},
most_watched AS (SELECT movie_id FROM supports ORDER BY support DESC, movie_id LIMIT 100),
chosen AS (SELECT * FROM watches SEMI JOIN most_watched USING (movie_id))
SELECT * FROM {sql.with_titles(sql.rules("chosen"))}"""


@validate_arguments
def liked_film_rules(
    spark: SparkSession,
    data_dir: str,
    min_rating: float = 4.0,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine "likes A, also likes B" rules, where a like means the user's latest rating is at least ``min_rating``."""
    likes = ops.current_ratings(read_table(spark, data_dir, "ratings")).filter(
        col("rating") >= min_rating
    )
    return ops.mine_pairs(materialize(likes.select(*ops.WATCH)), min_support).rules(
        min_confidence
    )


LIKED_FILM_RULES_SQL = f"""
WITH {sql.CURRENT_RATINGS}, likes AS (SELECT * FROM current_ratings WHERE rating >= 4)
SELECT * FROM {sql.rules("likes")}"""


@validate_arguments
def genre_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules between genres: users who watch one genre also watch another."""
    movies, ratings = read_movies_and_ratings(spark, data_dir)
    user_genres = ops.distinct_watches(
        ratings.join(lookup(ops.film_genres(movies)), "movie_id"), movie="genre"
    )
    return ops.mine_pairs(materialize(user_genres), min_support).rules(min_confidence)


GENRE_RULES_SQL = f"""
WITH {sql.CATALOGUE_WATCHES},
genres AS (SELECT movie_id, lower(trim(unnest(string_split(genres, '|')), ' ')) AS genre FROM catalogue),
tastes AS (SELECT DISTINCT user_id, genre AS movie_id FROM watches JOIN genres USING (movie_id) WHERE genre <> '')
SELECT * FROM {sql.rules("tastes")}"""
