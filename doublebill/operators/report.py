"""Human-readable reporting for pairs and rules: descriptions, previews and chart data."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, lit

from doublebill.functions.text import (
    PAIR_SENTENCE_TEMPLATE,
    RULE_LABEL_TEMPLATE,
    RULE_SENTENCE_TEMPLATE,
    format_template,
    format_two_decimals,
)
from doublebill.operators.ranking import first_n, top_ranked
from doublebill.operators.rules import RULE
from doublebill.settings import validate_arguments


def describe_pairs(named_pairs: DataFrame) -> DataFrame:
    """Add a ``sentence`` with both titles and the number of shared users."""
    return named_pairs.withColumn(
        "sentence",
        format_template(PAIR_SENTENCE_TEMPLATE, "title_a", "title_b", "pair_support"),
    )


def describe_rules(named_rules: DataFrame) -> DataFrame:
    """Add a ``sentence`` with both titles, the confidence to two decimals and the support."""
    sentence = format_template(
        RULE_SENTENCE_TEMPLATE,
        "antecedent_title",
        "consequent_title",
        format_two_decimals("confidence"),
        "pair_support",
    )
    return named_rules.withColumn("sentence", sentence)


def label_rules(named_rules: DataFrame) -> DataFrame:
    """Add a bar chart ``label`` to each rule."""
    return named_rules.withColumn(
        "label",
        format_template(RULE_LABEL_TEMPLATE, "antecedent_title", "consequent_title"),
    )


@validate_arguments
def preview(rows: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows by ``keys`` as a deterministic preview, not a ranking."""
    return first_n(rows, keys, n)


def strongest_first() -> list[Column]:
    """Return a total order for rules: descending confidence, then descending support, then ascending ids."""
    return [desc("confidence"), desc("pair_support"), *map(asc, RULE)]


@validate_arguments
def top_rules(rules: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` rules by confidence and support, with their ``rank``."""
    return top_ranked(rules, strongest_first(), k)


@validate_arguments
def rule_chart_data(named_rules: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` rules with their ``label`` for the confidence and support bar charts."""
    return label_rules(top_rules(named_rules, k)).select(
        "rank", *RULE, "confidence", "pair_support", "label"
    )


def labelled_union(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending each row's source as ``label_col``. Missing columns are null."""
    labelled = (
        df.select(lit(label).alias(label_col), "*") for label, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
