"""Graph jobs with films as vertices and association rules or co-watches as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from doublebill import operators as ops
from doublebill.plans import shared_sql as sql
from doublebill.plans.inputs import load_all_frequent_pairs, all_rules
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments


@validate_arguments
def rule_components(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Group films into connected components of the rule graph, such as a series and its related films."""
    rules = all_rules(spark, data_dir, min_support, min_confidence)
    components = ops.connected_components(rules.select(*ops.RULE)).toDF(
        "movie_id", "family_id"
    )
    component_sizes = components.groupBy("family_id").agg(
        count("*").alias("family_size")
    )
    return components.join(component_sizes, "family_id").select(
        "movie_id", "family_id", "family_size"
    )


RULE_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.WATCHES},
links AS (SELECT unnest([antecedent, consequent]) AS a, unnest([consequent, antecedent]) AS b FROM {sql.rules()}),
relatives AS (
  SELECT a AS movie_id, a AS relative FROM links UNION SELECT movie_id, b FROM relatives JOIN links ON a = relative)
SELECT movie_id, min(relative) AS family_id, count(*) AS family_size FROM relatives GROUP BY ALL"""


@validate_arguments
def rule_chains(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Compute the rule graph's transitive closure, with the minimum hops and maximum confidence product per pair."""
    return ops.rule_chains(all_rules(spark, data_dir, min_support, min_confidence))


RULE_CHAINS_SQL = f"""
WITH RECURSIVE {sql.WATCHES}, rules AS MATERIALIZED {sql.rules()},
chains AS (
  SELECT antecedent AS from_movie, consequent AS to_movie, 1::BIGINT AS length, confidence AS product FROM rules
  UNION ALL
  SELECT from_movie, consequent, length + 1, max(product * confidence) FROM chains JOIN rules ON antecedent = to_movie
  WHERE length < (SELECT count(DISTINCT antecedent) FROM rules) GROUP BY from_movie, consequent, length)
SELECT from_movie, to_movie, min(length) AS hops, max(product) AS strength
FROM chains WHERE from_movie <> to_movie GROUP BY ALL"""


@validate_arguments
def film_pagerank(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank for frequent films in the co-watch graph. The scores sum to 1."""
    return ops.pagerank(load_all_frequent_pairs(spark, data_dir, min_support), damping)


@validate_arguments
def film_communities(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT, seed: int = 0
) -> DataFrame:
    """Detect densely connected communities of frequent films in the co-watch graph.

    Each row has the film's community, the community size, and the observed and expected-by-chance fractions of
    co-watch weight within the community.
    """
    return ops.find_communities(
        load_all_frequent_pairs(spark, data_dir, min_support), seed
    )
