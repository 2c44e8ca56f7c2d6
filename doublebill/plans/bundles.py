"""Jobs for frequent itemset and sequential pattern mining.

An itemset or sequence is frequent if its support is at least ``min_support`` and at least ``min_share`` of all users.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size

from doublebill import operators as ops
from doublebill.functions.text import join_with_commas
from doublebill.plans import shared_sql as sql
from doublebill.plans.inputs import load_all_timed_watches, load_all_watches
from doublebill.scratch import materialize
from doublebill.settings import MIN_CONFIDENCE, MIN_SUPPORT, validate_arguments

MIN_SUPPORT_FRACTION = 0.005

_FLOOR_SQL = "(SELECT greatest(100, (n + 199) // 200) FROM population)"


def _itemsets_sql(threshold_sql: str) -> str:
    """Build the ``itemsets`` CTE by recursively extending each frequent itemset with one more film per user."""
    return f"""
holders AS (
  SELECT [movie_id] AS films, user_id FROM watches QUALIFY count(*) OVER (PARTITION BY movie_id) >= {threshold_sql}
  UNION ALL
  SELECT list_append(films, movie_id), user_id FROM holders JOIN watches USING (user_id) WHERE movie_id > films[-1]
  QUALIFY count(*) OVER (PARTITION BY films, movie_id) >= {threshold_sql}),
itemsets AS (SELECT films AS ids, count(*) AS support FROM holders GROUP BY ALL)"""


_WITH_ITEMSETS_SQL = (
    f"WITH RECURSIVE {sql.WATCHES}, {sql.USER_COUNT}, {_itemsets_sql(_FLOOR_SQL)}"
)


def _mine_itemsets(
    spark: SparkSession, data_dir: str, min_support: int, min_share: float
) -> DataFrame:
    watches = load_all_watches(spark, data_dir)
    return ops.frequent_itemsets(
        watches, ops.support_floor(watches, min_support, min_share)
    )


def _itemset_output_columns(size_column: str = "set_size") -> list[Column]:
    return [
        join_with_commas("films").alias("films"),
        size("films").cast("long").alias(size_column),
    ]


@validate_arguments
def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_share: float = MIN_SUPPORT_FRACTION,
) -> DataFrame:
    """Mine frequent film itemsets of all sizes."""
    return _mine_itemsets(spark, data_dir, min_support, min_share).select(
        *_itemset_output_columns(), "support"
    )


FREQUENT_ITEMSETS_SQL = f"""
{_WITH_ITEMSETS_SQL} SELECT array_to_string(ids, ',') AS films, len(ids) AS set_size, support FROM itemsets"""


@validate_arguments
def closed_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_share: float = MIN_SUPPORT_FRACTION,
) -> DataFrame:
    """Mine closed itemsets, which determine the support of every frequent itemset, and flag the maximal ones."""
    watches = load_all_watches(spark, data_dir)
    closed = ops.closed_itemsets(
        watches, ops.support_floor(watches, min_support, min_share)
    )
    return closed.select(*_itemset_output_columns(), "support", "maximal")


CLOSED_ITEMSETS_SQL = f"""
{_WITH_ITEMSETS_SQL}
SELECT array_to_string(s.ids, ',') AS films, len(s.ids) AS set_size, s.support, count(wider.support) = 0 AS maximal
FROM itemsets s LEFT JOIN itemsets wider ON len(wider.ids) > len(s.ids) AND list_has_all(wider.ids, s.ids)
GROUP BY s.ids, s.support HAVING coalesce(max(wider.support), 0) < s.support"""


@validate_arguments
def itemset_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_share: float = MIN_SUPPORT_FRACTION,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules with itemset antecedents, and flag those with higher confidence than all of their sub-rules."""
    rules = ops.itemset_rules(
        materialize(_mine_itemsets(spark, data_dir, min_support, min_share)),
        min_confidence,
    )
    return rules.withColumn("antecedents", join_with_commas("antecedents"))


ITEMSET_RULES_SQL = f"""
{_WITH_ITEMSETS_SQL},
splits AS (
  SELECT body.ids, consequent, whole.support, whole.support / body.support AS confidence
  FROM (SELECT *, unnest(ids) AS consequent FROM itemsets) whole
  JOIN itemsets body ON body.ids = [id FOR id IN whole.ids IF id <> consequent])
SELECT array_to_string(r.ids, ',') AS antecedents, r.consequent, r.support, r.confidence,
       r.confidence > coalesce(max(simpler.confidence), 0) AS improves
FROM (FROM splits WHERE confidence >= 0.7::DOUBLE) r LEFT JOIN splits simpler
  ON simpler.consequent = r.consequent AND len(simpler.ids) < len(r.ids) AND list_has_all(r.ids, simpler.ids)
GROUP BY r.ids, r.consequent, r.support, r.confidence"""


@validate_arguments
def top_itemsets(
    spark: SparkSession, data_dir: str, k: int = 100, min_size: int = 3
) -> DataFrame:
    """Find the ``k`` most frequent itemsets of at least ``min_size`` films without requiring a support threshold."""
    return ops.top_itemsets(load_all_watches(spark, data_dir), k, min_size).select(
        "rank", *_itemset_output_columns(), "support"
    )


# The support of the 100th-ranked triple among the top 32 films is a lower bound for the 100th-ranked itemset overall.
TOP_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.WATCHES}, {sql.SUPPORTS},
hits AS (FROM watches SEMI JOIN (FROM supports ORDER BY support DESC, movie_id LIMIT 32) USING (movie_id)),
hundredth AS MATERIALIZED (
  SELECT count(*) AS n FROM hits a JOIN hits b USING (user_id) JOIN hits c USING (user_id)
  WHERE a.movie_id < b.movie_id AND b.movie_id < c.movie_id
  GROUP BY a.movie_id, b.movie_id, c.movie_id ORDER BY n DESC LIMIT 1 OFFSET 99),
{_itemsets_sql("coalesce((SELECT n FROM hundredth), 1)")}
SELECT row_number() OVER (ORDER BY support DESC, len(ids), ids) AS rank, array_to_string(ids, ',') AS films,
       len(ids) AS set_size, support
FROM itemsets WHERE len(ids) >= 3 QUALIFY rank <= 100"""


@validate_arguments
def viewing_sequences(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    min_share: float = MIN_SUPPORT_FRACTION,
) -> DataFrame:
    """Mine frequent viewing sequences of two or more films, such as a series watched in order."""
    watches = load_all_timed_watches(spark, data_dir)
    sequences = ops.frequent_sequences(
        watches, ops.support_floor(watches, min_support, min_share)
    )
    return sequences.filter(size("films") > 1).select(
        *_itemset_output_columns("sequence_length"), "support"
    )


VIEWING_SEQUENCES_SQL = f"""
WITH RECURSIVE {sql.TIMED_WATCHES}, {sql.USER_COUNT},
followers AS (
  SELECT [movie_id] AS ids, user_id, rated_at AS reached_at FROM watches
  UNION ALL
  SELECT list_append(ids, movie_id), user_id, rated_at FROM followers JOIN watches USING (user_id)
  WHERE rated_at > reached_at QUALIFY count(*) OVER (PARTITION BY ids, movie_id) >= {_FLOOR_SQL})
SELECT array_to_string(ids, ',') AS films, len(ids) AS sequence_length, count(*) AS support
FROM followers WHERE len(ids) > 1 GROUP BY ids"""
