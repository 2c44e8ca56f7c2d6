"""Recommendation jobs that build top-k lists for films, products and users from pair counts and association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from doublebill import operators as ops
from doublebill.functions.measures import jaccard
from doublebill.plans import shared_sql as sql
from doublebill.plans.inputs import (
    load_all_frequent_pairs,
    load_all_watches,
    read_movies_and_ratings,
)
from doublebill.scratch import lookup, materialize, materialize_with_size
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments
from doublebill.sources.data_folder import read_table


def _top_cooccurring_films(watches: DataFrame, k: int, min_support: int) -> DataFrame:
    """Return the top ``k`` co-occurring frequent films for each frequent film, with their confidence."""
    frequent_films = lookup(ops.frequent_items(ops.item_support(watches), min_support))
    top_pairs = ops.top_companions(ops.restrict_to_items(watches, frequent_films), k)
    with_viewers = ops.with_film_values(
        top_pairs, frequent_films, "support", viewers="antecedent"
    )
    return with_viewers.withColumn("confidence", col("pair_support") / col("viewers"))


@validate_arguments
def also_watched(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Build a "viewers also watched" list of ``k`` titles for every watched catalogue film, with no minimum support."""
    watches, titles = ops.load_watches(
        *read_movies_and_ratings(spark, data_dir), num_movies=None
    )
    top_pairs = _top_cooccurring_films(watches, k, min_support=0)
    with_titles = ops.with_film_values(
        top_pairs, titles.lookup, "title", other_title="consequent"
    )
    with_titles = with_titles.withColumnsRenamed(
        {"antecedent": "movie_id", "consequent": "other_movie"}
    )
    return with_titles.select(
        "movie_id", "rank", "other_movie", "other_title", "pair_support", "confidence"
    )


ALSO_WATCHED_SQL = f"""
WITH {sql.CATALOGUE_WATCHES}
SELECT antecedent AS movie_id,
       row_number() OVER (PARTITION BY antecedent ORDER BY pair_support DESC, consequent) AS rank,
       consequent AS other_movie, title AS other_title, pair_support, confidence
FROM {sql.scored(min_support=0)} JOIN catalogue c ON c.movie_id = consequent QUALIFY rank <= 10"""


@validate_arguments
def similar_films(
    spark: SparkSession, data_dir: str, k: int = 10, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return each frequent film's top ``k`` neighbours by Jaccard similarity, which limits popularity bias."""
    pairs = load_all_frequent_pairs(spark, data_dir, min_support).with_supports()
    similarity = jaccard(col("pair_support"), col("support_a"), col("support_b"))
    directed_pairs = ops.both_directions(pairs.withColumn("jaccard", similarity))
    directed_pairs = directed_pairs.withColumnsRenamed(
        {"antecedent": "movie_id", "consequent": "other_movie"}
    )
    most_similar = ops.top_per_group(
        directed_pairs, "movie_id", [desc("jaccard"), "other_movie"], k
    )
    return most_similar.select(
        "movie_id", "rank", "other_movie", "pair_support", "jaccard"
    )


SIMILAR_FILMS_SQL = f"""
WITH {sql.WATCHES},
overlap AS (
  SELECT *, pair_support / (antecedent_support + consequent_support - pair_support) AS jaccard FROM {sql.scored()})
SELECT antecedent AS movie_id, row_number() OVER (PARTITION BY antecedent ORDER BY jaccard DESC, consequent) AS rank,
       consequent AS other_movie, pair_support, jaccard
FROM overlap QUALIFY rank <= 10"""


@validate_arguments
def parts_bought_together(
    spark: SparkSession, data_dir: str, k: int = 3, min_support: int = 20
) -> DataFrame:
    """Mine orders for each product's top ``k`` co-purchased products. The number of products grows with the data."""
    parts = lookup(read_table(spark, data_dir, "part").toDF("movie_id", "p_name"))
    purchases = ops.distinct_watches(
        read_table(spark, data_dir, "lineitem"), user="l_orderkey", movie="l_partkey"
    )
    top_pairs = _top_cooccurring_films(
        materialize(ops.restrict_to_items(purchases, parts)), k, min_support
    )
    with_names = ops.with_film_values(
        top_pairs, parts, "p_name", consequent_name="consequent"
    )
    return with_names.select(
        "antecedent",
        "rank",
        "consequent",
        "consequent_name",
        "pair_support",
        "confidence",
    )


PARTS_BOUGHT_TOGETHER_SQL = f"""
WITH purchases AS (
  SELECT DISTINCT l_orderkey AS user_id, l_partkey AS movie_id FROM lineitem SEMI JOIN part ON l_partkey = p_partkey)
SELECT antecedent, row_number() OVER (PARTITION BY antecedent ORDER BY pair_support DESC, consequent) AS rank,
       consequent, p_name AS consequent_name, pair_support, confidence
FROM {sql.scored("purchases", 20)} JOIN part ON p_partkey = consequent QUALIFY rank <= 3"""


@validate_arguments
def recommend_from_rules(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend each user's top ``k`` unwatched films, each with the watched film that triggered its rule."""
    watches = load_all_watches(spark, data_dir)
    return ops.suggest(
        watches, ops.mine_pairs(watches, min_support).rules(min_confidence), k
    )


def _recommendations_sql(watches: str) -> str:
    return f"""(
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, consequent) AS rank,
         consequent AS movie_id, confidence AS score, antecedent AS because_of
  FROM (
    SELECT w.user_id, r.* FROM {watches} w JOIN {sql.rules(watches)} r ON w.movie_id = antecedent
    ANTI JOIN {watches} seen ON seen.user_id = w.user_id AND seen.movie_id = consequent
    QUALIFY row_number() OVER (PARTITION BY w.user_id, consequent ORDER BY confidence DESC, antecedent) = 1)
  QUALIFY rank <= 5)"""


RECOMMEND_FROM_RULES_SQL = (
    f"WITH {sql.WATCHES} SELECT * FROM {_recommendations_sql('watches')}"
)


@validate_arguments
def recommendation_hit_rate(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Compare the hit rate at ``k`` of the rules with a popularity baseline, holding out each user's last film."""
    holdout = ops.hold_out_last(read_table(spark, data_dir, "ratings"))
    rules = ops.mine_pairs(holdout.training, min_support).rules(min_confidence)
    rule_stats = ops.hit_rate(ops.suggest(holdout.training, rules, k), holdout.held_out)
    baseline_stats = ops.popularity_hit_rate(
        holdout, materialize_with_size(ops.popularity_chart(holdout.training)), k
    )
    return ops.labelled_union(
        "method", {"popular": baseline_stats, "rules": rule_stats}
    )


RECOMMENDATION_HIT_RATE_SQL = f"""
WITH {sql.VALID_RATINGS},
placed AS (SELECT user_id, movie_id, min(line_no) AS place FROM identified GROUP BY ALL),
held_out AS (
  SELECT * FROM placed WINDOW own AS (PARTITION BY user_id)
  QUALIFY place = max(place) OVER own AND count(*) OVER own > 1),
training AS (SELECT * FROM placed ANTI JOIN held_out USING (user_id, movie_id)),
chart AS (
  SELECT list(movie_id ORDER BY n DESC, movie_id) AS films
  FROM (SELECT movie_id, count(*) AS n FROM training GROUP BY ALL)),
offers AS (
  SELECT 'rules' AS method, user_id, movie_id FROM {_recommendations_sql("training")}
  UNION ALL SELECT 'popular', user_id, unnest([f FOR f IN films[:len(seen) + 5] IF NOT list_contains(seen, f)][:5])
  FROM (SELECT user_id, list(movie_id) AS seen FROM training GROUP BY ALL), chart)
SELECT m AS method, (SELECT count(*) FROM held_out) AS tested,
  (SELECT count(DISTINCT user_id) FROM offers JOIN held_out USING (user_id) WHERE offers.method = m) AS served,
  (SELECT count(*) FROM offers JOIN held_out USING (user_id, movie_id) WHERE offers.method = m) AS hits,
  (SELECT count(*) FROM offers JOIN held_out USING (user_id, movie_id) WHERE offers.method = m)
    / (SELECT nullif(count(*), 0) FROM held_out) AS hit_rate
FROM unnest(['popular', 'rules']) t(m)"""
