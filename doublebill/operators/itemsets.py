"""Mine frequent itemsets and sequences of any length. An itemset is stored as the ascending array ``films``."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    desc,
    explode,
    getbit,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from doublebill.operators.cohort import restrict_to_items
from doublebill.operators.pairs import item_support
from doublebill.operators.patterns import pattern_sort_order, frequent_patterns
from doublebill.operators.ranking import first_n, top_ranked
from doublebill.operators.rules import confident_rules, frequent_items
from doublebill.operators.watches import count_users
from doublebill.scratch import lookup, materialize, repartition_if_large
from doublebill.settings import MIN_CONFIDENCE, validate_arguments

# The top-k search starts with this many of the most watched films and expands by this factor on each iteration.
FIRST_WIDTH = 32
WIDENING = 4

_RULE = ["antecedents", "consequent"]


@validate_arguments
def support_floor(watches: DataFrame, min_support: int, min_share: float) -> int:
    """Return the smallest user count meeting ``min_support`` and ``min_share`` of all users, using exact arithmetic."""
    return max(min_support, math.ceil(Fraction(str(min_share)) * count_users(watches)))


@validate_arguments
def frequent_itemsets(watches: DataFrame, min_support: int) -> DataFrame:
    """Return every itemset that at least ``min_support`` users watched in full, with its ``support``.

    Films in a basket are processed in ascending order of support, which keeps the projections of popular films short.
    """
    frequent_watches = watches.join(
        lookup(frequent_items(item_support(watches), min_support)), "movie_id"
    )
    patterns = frequent_patterns(frequent_watches, ["support", "movie_id"], min_support)
    return patterns.select(sort_array("pattern").alias("films"), "support")


@validate_arguments
def frequent_sequences(timed: DataFrame, min_support: int) -> DataFrame:
    """Return every sequence of ``films`` watched by at least ``min_support`` users, with its ``support``.

    Timestamps within a sequence must be strictly increasing.
    """
    frequent_watches = restrict_to_items(
        timed, lookup(frequent_items(item_support(timed), min_support))
    )
    return frequent_patterns(
        frequent_watches, ["rated_at"], min_support
    ).withColumnRenamed("pattern", "films")


@validate_arguments
def itemset_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the association rules from an ``antecedents`` array to one ``consequent`` that meet ``min_confidence``.

    ``improves`` is true if a rule has higher confidence than every rule with a proper subset of its antecedents. Most
    rules are already dominated by a rule with one fewer antecedent, so only the rest are checked against all subsets.

    ``itemsets`` is scanned first to size the partitions, so pass a materialized table.
    """
    load = _entries(itemsets, "films", size("films"))
    antecedent_supports = itemsets.select(
        col("films").alias("antecedents"), col("support").alias("body_support")
    )
    scored = _shuffle_join(
        _split_consequents(repartition_if_large(itemsets, "films", load=load)),
        antecedent_supports,
        ["antecedents"],
        load,
    )
    scored = scored.withColumn("confidence", col("support") / col("body_support")).drop(
        "body_support"
    )
    rules = materialize(confident_rules(scored, min_confidence))
    antecedents = col("antecedents")
    immediate_subsets = transform(
        antecedents, lambda film: array_remove(antecedents, film)
    )
    num_subsets = F.pow(lit(2), size(antecedents)).cast("long") - 1
    masks = sequence(lit(0), num_subsets - 1)
    proper_subsets = transform(
        masks,
        lambda mask: F.filter(antecedents, lambda _, index: getbit(mask, index) == 1),
    )
    candidates = materialize(
        _filter_dominated_rules(
            rules, immediate_subsets, size(antecedents), rules, load
        )
    )
    improving_rules = _filter_dominated_rules(
        candidates, proper_subsets, num_subsets, rules, load
    ).select(*_RULE, lit(True).alias("improves"))
    return _shuffle_join(rules, improving_rules, _RULE, load, "left").fillna(
        False, "improves"
    )


@validate_arguments
def top_itemsets(watches: DataFrame, k: int, min_size: int) -> DataFrame:
    """Return the ``k`` most frequent itemsets of at least ``min_size`` films, with ties broken by smaller size, then ids.

    The search starts with the most watched films and expands until every excluded film has lower support than the
    k-th itemset found. Each iteration uses the support of the previous k-th itemset as its threshold.
    """
    supports = materialize(item_support(watches))
    num_films, threshold = FIRST_WIDTH, 1
    while True:
        top_films = lookup(
            first_n(
                frequent_items(supports, threshold),
                [desc("support"), "movie_id"],
                num_films,
            )
        )
        top_patterns = materialize(
            frequent_patterns(
                restrict_to_items(watches, top_films),
                ["movie_id"],
                threshold,
                min_size,
                k,
            )
        )
        num_patterns, lowest_support = top_patterns.agg(
            count("*"), F.min("support")
        ).first()
        threshold = lowest_support if num_patterns == k else threshold
        if frequent_items(supports, threshold).count() <= num_films:
            return top_ranked(top_patterns, pattern_sort_order(), k).withColumnRenamed(
                "pattern", "films"
            )
        num_films *= WIDENING


def _split_consequents(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per ``consequent``, with the remaining films as ``antecedents``."""
    exploded = itemsets.withColumn("consequent", explode("films"))
    return exploded.select(
        array_remove("films", col("consequent")).alias("antecedents"),
        "consequent",
        "support",
    )


def _filter_dominated_rules(
    candidates: DataFrame,
    antecedent_subsets: Column,
    num_subsets: Column,
    rules: DataFrame,
    load: int,
) -> DataFrame:
    """Drop candidates whose confidence is matched or exceeded by a more general rule.

    A more general rule has the same consequent and one of the ``antecedent_subsets`` as its antecedents. Each candidate
    has ``num_subsets`` such subsets, and ``load`` is an upper bound on the number of array elements in ``rules``.
    """
    load += _entries(candidates, "antecedents", num_subsets)
    general_rules = rules.select(
        col("antecedents").alias("simpler"),
        "consequent",
        col("confidence").alias("rival"),
    )
    exploded = repartition_if_large(candidates, *_RULE, load=load).withColumn(
        "simpler", explode(antecedent_subsets)
    )
    dominated = _shuffle_join(
        exploded, general_rules, ["simpler", "consequent"], load
    ).filter(col("rival") >= col("confidence"))
    return _shuffle_join(candidates, dominated.select(*_RULE), _RULE, load, "left_anti")


def _entries(df: DataFrame, array_col: str, num_copies: Column) -> int:
    """Count the elements that ``array_col`` would hold after replicating each row ``num_copies`` times."""
    return df.agg(F.sum(size(array_col).cast("long") * num_copies)).first()[0] or 0


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: list[str], load: int, how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join with enough partitions for ``load`` array elements.

    Neither side is broadcast: itemsets compress so well that even millions of them look small on disk.
    """
    left, right = (
        repartition_if_large(side, *keys, load=load) for side in (left, right)
    )
    return left.join(right.hint("merge"), keys, how)
