"""Measure how audience overlap varies with shared genres and the gap between release years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    try_divide,
)

from doublebill.functions.numbers import choose_two, integer_divide
from doublebill.operators.catalogue import (
    current_catalogue,
    genre_names,
    release_year,
    with_film_values,
)
from doublebill.operators.pairs import bucket_mates
from doublebill.operators.rules import FrequentPairs
from doublebill.scratch import materialize, materialize_with_size
from doublebill.settings import MIN_CONFIDENCE, validate_arguments

SIMILARITY_COLUMNS = ["shared_genres", "decades_apart"]


@validate_arguments
def co_watching_by_likeness(
    mined: FrequentPairs,
    movies: DataFrame,
    users: int,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Group all pairs of frequent films by ``shared_genres`` and ``decades_apart``, which is -1 for an unknown year.

    Each group reports its number of ``pairs``, their ``co_watches``, the count ``expected`` under independence, the
    ``lift`` and the number of ``rules``. Pairs without a shared user are never enumerated: films with the same genres
    and year form one category, and the sums for two categories are derived from the per-category totals.
    """
    category = struct(
        sort_array(genre_names()).alias("genres"), release_year().alias("year")
    )
    film_categories = current_catalogue(movies).select(
        "movie_id", category.alias("kind")
    )
    films = materialize_with_size(film_categories.join(mined.films.lookup, "movie_id"))

    pair_support = col("pair_support")
    support = col("support").cast("double")
    num_rules = sum(
        count_if(pair_support / col(f"support_{side}") >= min_confidence)
        for side in "ab"
    )
    observed = (
        with_film_values(
            mined.with_supports(),
            films.lookup,
            "kind",
            kind_a="movie_a",
            kind_b="movie_b",
        )
        .groupBy(*_similarity_features(col("kind_a"), col("kind_b")))
        .agg(F.sum(pair_support).alias("co_watches"), num_rules.alias("rules"))
    )

    aggregates = (
        count("*").alias("films"),
        F.sum(support).alias("watches"),
        F.sum(support * support).alias("squares"),
    )
    categories = films.table.groupBy("kind").agg(
        F.min("movie_id").alias("name"), struct("kind", *aggregates).alias("totals")
    )
    categories = materialize(categories.withColumn("everything", lit(0)))
    totals = col("totals")
    a = col("totals_a")
    b = col("totals_b")
    within_category = categories.filter(totals["films"] > 1).select(
        *_similarity_features(totals["kind"], totals["kind"]),
        choose_two(totals["films"]),
        (totals["watches"] ** 2 - totals["squares"]) / 2,
    )
    across_categories = bucket_mates(
        categories, "everything", "name", carry="totals"
    ).select(
        *_similarity_features(a["kind"], b["kind"]),
        a["films"] * b["films"],
        a["watches"] * b["watches"],
    )
    return (
        within_category.union(across_categories)
        .toDF(*SIMILARITY_COLUMNS, "pairs", "products")
        .groupBy(*SIMILARITY_COLUMNS)
        .agg(
            F.sum("pairs").alias("pairs"),
            try_divide(F.sum("products"), lit(users)).alias("expected"),
        )
        .join(observed, SIMILARITY_COLUMNS, "left")
        .fillna(0, ["co_watches", "rules"])
        .withColumn("lift", col("co_watches") / col("expected"))
        .select(*SIMILARITY_COLUMNS, "pairs", "co_watches", "expected", "lift", "rules")
    )


def _similarity_features(a: Column, b: Column) -> list[Column]:
    shared_genres = coalesce(
        array_size(array_intersect(a["genres"], b["genres"])), lit(0)
    ).cast("long")
    decades_apart = coalesce(integer_divide(F.abs(a["year"] - b["year"]), 10), lit(-1))
    return [shared_genres.alias("shared_genres"), decades_apart.alias("decades_apart")]
