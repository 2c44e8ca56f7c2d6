"""Approximations that avoid shuffling the ratings log: HyperLogLog sketches and deterministic user sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from doublebill.functions.numbers import deterministic_uniform
from doublebill.functions.times import format_month, month_index
from doublebill.operators.watches import dated, identified
from doublebill.settings import validate_arguments

# 2**13 registers take at most 8 KiB per sketch and give a standard error of 1.15%.
SKETCH_BITS = 13


def audience_sketches(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of each movie's distinct viewers. Duplicate ratings do not affect it."""
    return (
        identified(ratings)
        .groupBy("movie_id", *group_cols)
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches from all batches into one per movie."""
    return sketches.groupBy("movie_id").agg(hll_union_agg("sketch").alias("sketch"))


def estimate_support(sketches: DataFrame) -> DataFrame:
    """Compute each movie's ``support_estimate``. Expects one sketch per movie."""
    return sketches.select(
        "movie_id", hll_sketch_estimate("sketch").alias("support_estimate")
    )


def estimate_users(sketches: DataFrame) -> int:
    """Estimate the number of distinct users across all sketches."""
    return sketches.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[0]


@validate_arguments
def rolling_audience(ratings: DataFrame, months: int) -> DataFrame:
    """Compute ``viewers_estimate`` over the trailing ``months`` for each movie and ``rating_month`` with a rating."""
    monthly = audience_sketches(
        dated(ratings).withColumn("month", month_index(col("rated_at"))), "month"
    )
    trailing_window = (
        Window.partitionBy("movie_id").orderBy("month").rangeBetween(1 - months, 0)
    )
    viewers = hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
        "viewers_estimate"
    )
    return monthly.select(
        "movie_id", format_month(col("month")).alias("rating_month"), viewers
    )


@validate_arguments
def sample_users(rows: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Sample a fraction ``share`` of users, keeping all their rows. Selection depends only on the user id and seed."""
    return rows.filter(deterministic_uniform("user_id", seed) < share)
