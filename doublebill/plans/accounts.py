"""User-level jobs: duplicate and near-duplicate histories, k-core filtering and audience coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from doublebill import operators as ops
from doublebill.functions.text import join_with_commas
from doublebill.plans import shared_sql as sql
from doublebill.plans.inputs import load_all_watches
from doublebill.scratch import lookup
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments
from doublebill.sources.data_folder import read_table


def identical_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find baskets that are identical across multiple users, with the user count for each."""
    baskets = ops.baskets(ops.identified(read_table(spark, data_dir, "ratings")))
    basket_counts = baskets.groupBy("films").agg(
        count("*").alias("users"), F.min("user_id").alias("first_user")
    )
    size = F.size("films").cast("long").alias("basket_size")
    return basket_counts.filter(col("users") > 1).select(
        join_with_commas("films").alias("films"), size, "users", "first_user"
    )


IDENTICAL_BASKETS_SQL = f"""
WITH {sql.WATCHES},
baskets AS (
  SELECT user_id, string_agg(movie_id, ',' ORDER BY movie_id) AS films, count(*) AS basket_size
  FROM watches GROUP BY ALL)
SELECT films, basket_size, count(*) AS users, min(user_id) AS first_user FROM baskets GROUP BY ALL HAVING users > 1"""


@validate_arguments
def near_copy_accounts(
    spark: SparkSession, data_dir: str, min_films: int = 20, min_jaccard: float = 0.9
) -> DataFrame:
    """Find all pairs of accounts with long, near-duplicate histories, which inflate pair counts."""
    return ops.near_copies(
        ops.identified(read_table(spark, data_dir, "ratings")), min_films, min_jaccard
    )


NEAR_COPY_ACCOUNTS_SQL = f"""
WITH {sql.WATCHES}, long AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM watches QUALIFY size >= 20)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_films,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM long a JOIN long b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.9::DOUBLE"""


@validate_arguments
def rules_without_copies(
    spark: SparkSession,
    data_dir: str,
    min_films: int = 20,
    min_jaccard: float = 0.9,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules after removing near-duplicate accounts, so that they cannot produce spurious rules.

    Accounts are grouped into connected components of near-duplicates, and only the smallest user ID in each is kept.
    """
    watches = load_all_watches(spark, data_dir)
    duplicates = lookup(
        ops.copy_rings(watches, min_films, min_jaccard).filter(
            col("user_id") != col("ring")
        )
    )
    return ops.mine_pairs(
        watches.join(duplicates, "user_id", "left_anti"), min_support
    ).rules(min_confidence)


RULES_WITHOUT_COPIES_SQL = f"""
WITH RECURSIVE {sql.WATCHES},
links AS (SELECT unnest([user_a, user_b]) AS a, unnest([user_b, user_a]) AS b FROM ({NEAR_COPY_ACCOUNTS_SQL})),
rings AS (SELECT a AS user_id, a AS member FROM links UNION SELECT user_id, b FROM rings JOIN links ON a = member),
originals AS (FROM watches ANTI JOIN (FROM rings WHERE member < user_id) USING (user_id))
SELECT * FROM {sql.rules("originals")}"""


@validate_arguments
def dense_core(
    spark: SparkSession, data_dir: str, min_films: int = 5, min_viewers: int = 20
) -> DataFrame:
    """Iteratively prune watches until every user meets ``min_films`` and every film meets ``min_viewers``."""
    return ops.dense_core(load_all_watches(spark, data_dir), min_films, min_viewers)


DENSE_CORE_SQL = f"""
WITH RECURSIVE {sql.WATCHES},
peeled AS (
  SELECT user_id, movie_id, false AS stable FROM watches
  UNION ALL
  SELECT user_id, movie_id, bool_and(stays) OVER () FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY movie_id) >= 20 AS stays
    FROM peeled WHERE NOT stable)
  QUALIFY stays)
SELECT user_id, movie_id FROM peeled WHERE stable"""


@validate_arguments
def audience_cover(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Select ``k`` films by greedy maximum coverage, each adding the most viewers not yet covered."""
    return ops.audience_cover(ops.identified(read_table(spark, data_dir, "ratings")), k)


AUDIENCE_COVER_SQL = f"""
WITH RECURSIVE {sql.WATCHES},
baskets AS (SELECT list(movie_id) AS films FROM watches GROUP BY user_id),
picks AS (
  SELECT []::BIGINT[] AS picked, 0::BIGINT AS new_users
  UNION ALL
  SELECT list_append(picked, film), count(*)
  FROM (SELECT picked, unnest(films) AS film FROM picks, baskets WHERE NOT list_has_any(films, picked))
  WHERE len(picked) < 20 GROUP BY picked, film QUALIFY row_number() OVER (ORDER BY count(*) DESC, film) = 1)
SELECT len(picked) AS pick_no, picked[-1] AS movie_id, new_users,
       sum(new_users) OVER (ORDER BY len(picked))::BIGINT AS users_reached
FROM picks WHERE len(picked) > 0"""
