"""Film catalogue operators: deduplication, genre parsing and title lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode,
    isnull,
    lit,
    lower,
    max_by,
    regexp_extract,
    split,
    transform,
    trim,
    when,
)


def current_catalogue(movies: DataFrame) -> DataFrame:
    """Deduplicate by ``movie_id``, keeping ``line_no`` from the first row and all other values from the last."""
    attribute_cols = [
        name for name in movies.columns if name not in ("movie_id", "line_no")
    ]
    return (
        movies.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            *(max_by(name, "line_no").alias(name) for name in attribute_cols),
            F.min("line_no").alias("line_no"),
        )
    )


def genre_names() -> Column:
    """Parse the pipe-delimited ``genres`` column into an array of distinct, lower-case names."""
    names = transform(split("genres", r"\|"), lambda name: lower(trim(name)))
    return array_remove(array_distinct(names), "")


def release_year() -> Column:
    """Extract the year in parentheses at the end of ``title``, or null if there is none."""
    return regexp_extract("title", r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def film_genres(movies: DataFrame) -> DataFrame:
    """Return one row per film and lower-case ``genre``."""
    return current_catalogue(movies).select(
        "movie_id", explode(genre_names()).alias("genre")
    )


def compare_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two deduplicated catalogue snapshots, returning each film's ``status``, ``old_title`` and ``new_title``."""
    old, new = (
        snapshot.select(
            "movie_id",
            col("title").alias(f"{name}_title"),
            lit(True).alias(f"in_{name}"),
        )
        for name, snapshot in (("old", old), ("new", new))
    )
    status = when(isnull("in_old"), "added").when(isnull("in_new"), "removed")
    status = status.when(
        col("old_title").eqNullSafe(col("new_title")), "unchanged"
    ).otherwise("retitled")
    return old.join(new, "movie_id", "full").select(
        "movie_id", status.alias("status"), "old_title", "new_title"
    )


def with_film_values(
    df: DataFrame, films: DataFrame, value_col: str, **join_keys: str
) -> DataFrame:
    """Join ``films[value_col]`` once per keyword argument, which maps an output column to its film id join key.

    Rows with no matching film in ``films`` are dropped.
    """
    for output_col, join_key in join_keys.items():
        lookup_df = films.select(
            col("movie_id").alias(join_key), col(value_col).alias(output_col)
        )
        df = df.join(lookup_df, join_key).select(*df.columns, output_col)
    return df


def name_pairs(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``title_a`` and ``title_b``."""
    return with_film_values(
        pairs, titles, "title", title_a="movie_a", title_b="movie_b"
    )


def name_rules(rules: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``antecedent_title`` and ``consequent_title``."""
    return with_film_values(
        rules,
        titles,
        "title",
        antecedent_title="antecedent",
        consequent_title="consequent",
    )
