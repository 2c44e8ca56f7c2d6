"""Jobs that validate the inputs and prepare cohorts, watches, indexes and vectors for mining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, max_by, when

from doublebill import operators as ops
from doublebill.functions.text import join_with_commas
from doublebill.plans import shared_sql as sql
from doublebill.plans.inputs import read_movies_and_ratings
from doublebill.scratch import (
    MaterializedTable,
    lookup,
    materialize_with_size,
    materialize_with_count,
    spread,
)
from doublebill.settings import NUM_MOVIES, NUM_USERS, validate_arguments
from doublebill.sources.data_folder import read_table
from doublebill.sources.results import WATCHES
from doublebill.sources.store import Store, Table

MOVIE_INDEX = Table("titles", "movie_idx long, movie_id long, title string")
VECTORS = Table("vectors", "user_id long, user_idx long, watched array<int>")


def distinct_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ratings to one row per user and movie."""
    return ops.distinct_watches(read_table(spark, data_dir, "ratings"))


DISTINCT_WATCHES_SQL = f"WITH {sql.WATCHES} SELECT * FROM watches"


@validate_arguments
def first_n_items(
    spark: SparkSession, data_dir: str, num_movies: int | None = NUM_MOVIES
) -> DataFrame:
    """Return the first ``num_movies`` catalogue movies, each with its title and first line number."""
    selected_movies = ops.first_n_items(
        read_table(spark, data_dir, "movies"), num_movies
    )
    return selected_movies.select("movie_id", "line_no", "title")


FIRST_N_ITEMS_SQL = f"WITH {sql.USER_ARRIVALS} SELECT movie_id, first_line AS line_no, title FROM leading_films"


@validate_arguments
def first_n_users(
    spark: SparkSession,
    data_dir: str,
    num_users: int | None = NUM_USERS,
    num_movies: int | None = NUM_MOVIES,
) -> DataFrame:
    """Return the first ``num_users`` users to rate a selected movie, with the line number where each first does so."""
    movies, ratings = read_movies_and_ratings(spark, data_dir)
    movie_ids = lookup(ops.first_n_items(movies, num_movies).select("movie_id"))
    return ops.first_n_users(ops.restrict_to_items(ratings, movie_ids), num_users)


FIRST_N_USERS_SQL = f"WITH {sql.USER_ARRIVALS} SELECT user_id, line_no FROM arrivals WHERE place <= 330975"


@validate_arguments
def load_watches(
    spark: SparkSession,
    data_dir: str,
    num_users: int | None = NUM_USERS,
    num_movies: int | None = NUM_MOVIES,
) -> DataFrame:
    """Return the watches for the cohort of the first ``num_movies`` movies and ``num_users`` users."""
    return ops.load_watches(
        *read_movies_and_ratings(spark, data_dir), num_users, num_movies
    ).watches


LOAD_WATCHES_SQL = f"WITH {sql.COHORT_WATCHES} SELECT * FROM watches"


@validate_arguments
def load_cohort_vectors(
    spark: SparkSession,
    data_dir: str,
    num_users: int | None = NUM_USERS,
    num_movies: int | None = NUM_MOVIES,
    output: str | None = None,
) -> DataFrame:
    """Build a binary watch vector for each user in the cohort, with one element per selected movie.

    Writes three tables to ``output``: the cohort's ``watches``, its ``vectors`` as 0/1 arrays and ``titles``, which
    maps vector indices to movies. The returned vectors are formatted as comma-separated strings.
    """
    movie_index, baskets, vectors = build_cohort_vectors(
        spark, data_dir, num_users, num_movies
    )
    indexed_watches = baskets.table.select(
        "user_id", explode("basket").alias("movie_idx")
    )
    store = Store(spark, output)
    with store.commit("load"):
        store.replace(WATCHES, indexed_watches.join(movie_index.lookup, "movie_idx"))
        store.replace(MOVIE_INDEX, movie_index.table)
        vectors = store.replace(VECTORS, vectors)
    return vectors.withColumn("watched", join_with_commas("watched"))


def build_cohort_vectors(
    spark: SparkSession, data_dir: str, num_users: int | None, num_movies: int | None
) -> tuple[MaterializedTable, MaterializedTable, DataFrame]:
    """Return a cohort's materialized movie index and baskets, and its lazily evaluated binary watch vectors."""
    movies, ratings = read_movies_and_ratings(spark, data_dir)
    movie_index = materialize_with_count(
        ops.index_items(ops.leading_titles(movies, num_movies))
    )
    baskets = ops.cohort_baskets(ratings, movie_index, num_users, "movie_idx")
    indexed = (
        spread(ops.index_users(baskets), "user_id")
        if baskets.is_small
        else ops.index_users(baskets)
    )
    sparse = indexed.withColumns(
        {"width": lit(movie_index.rows), "positions": col("basket").cast("array<int>")}
    )
    return movie_index, baskets, ops.watch_vectors(sparse)


LOAD_COHORT_VECTORS_SQL = f"""
WITH {sql.COHORT_WATCHES}, slots AS (SELECT list(movie_id ORDER BY movie_id) AS ids FROM leading_films)
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx,
       array_to_string([list_contains(films, id)::INT FOR id IN ids], ',') AS watched
FROM (SELECT user_id, list(movie_id) AS films FROM watches GROUP BY ALL), slots"""


def index_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a contiguous matrix row index, ordered by user ID."""
    users = (
        ops.identified(read_table(spark, data_dir, "ratings"))
        .select("user_id")
        .distinct()
    )
    return ops.index_users(users)


INDEX_USERS_SQL = f"""
WITH {sql.VALID_RATINGS}
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM identified GROUP BY user_id"""


def item_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue movie with a contiguous index and its latest title."""
    return ops.item_titles(read_table(spark, data_dir, "movies"))


ITEM_TITLES_SQL = f"""
WITH {sql.CATALOGUE} SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS movie_idx, title FROM catalogue"""


def sparse_watch_vectors(
    spark: SparkSession, data_dir: str, vectors: str | None = None
) -> DataFrame:
    """Encode each user's watch vector over the full catalogue as its nonzero indices.

    If ``vectors`` is set, encode the Parquet table at that path instead. It must contain ``user_id`` and the 0/1
    array ``watched``.
    """
    if vectors:
        sparse = ops.vectors_to_baskets(
            spark.read.parquet(vectors).select("user_id", "watched")
        )
    else:
        movies, ratings = read_movies_and_ratings(spark, data_dir)
        movie_index = ops.index_items(
            materialize_with_size(movies.select("movie_id").dropna().distinct())
        )
        sparse = ops.sparse_vectors(ops.identified(ratings), movie_index)
    return sparse.withColumn("positions", join_with_commas("positions"))


SPARSE_WATCH_VECTORS_SQL = f"""
WITH {sql.CATALOGUE_WATCHES},
slots AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS slot, count(*) OVER () AS width FROM catalogue)
SELECT user_id, width, string_agg(slot, ',' ORDER BY slot) AS positions
FROM watches JOIN slots USING (movie_id) GROUP BY ALL"""


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the catalogue and ratings that would affect or break a mining run.

    The ratings are scanned once and aggregated to one row per movie before being joined to the catalogue.
    """
    movies, ratings = read_movies_and_ratings(spark, data_dir)
    valid_rating = coalesce(
        col("rating").between(ops.LOWEST_RATING, ops.HIGHEST_RATING), lit(False)
    )
    has_user_id = col("user_id").isNotNull()
    has_movie_id = col("movie_id").isNotNull()
    rating_stats = (
        ratings.groupBy(*ops.WATCH)
        .agg(
            F.count("*").alias("rows"),
            count_if(~valid_rating).alias("bad_ratings"),
            count_if(coalesce("rated_at", lit(0)) <= 0).alias("bad_times"),
        )
        .groupBy("movie_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", "bad_ratings", "bad_times")),
            F.sum(when(has_user_id & has_movie_id, col("rows")).otherwise(0)).alias(
                "keyed_rows"
            ),
            count_if(has_user_id & has_movie_id).alias("watches"),
        )
    )
    catalogue = movies.groupBy("movie_id").agg(
        F.count("*").alias("listings"), max_by("title", "line_no").alias("title")
    )
    in_catalogue = has_movie_id & col("listings").isNotNull()
    checks = {
        "null_key": col("rows") - col("keyed_rows"),
        "repeated_watch": col("keyed_rows") - col("watches"),
        "unknown_film": when(has_movie_id & ~in_catalogue, col("rows")),
        "bad_rating": col("bad_ratings"),
        "bad_time": col("bad_times"),
        "null_film_id": when(~has_movie_id, col("listings")),
        "repeated_film_id": when(in_catalogue & (col("listings") > 1), 1),
        "untitled_film": when(in_catalogue & (coalesce("title", lit("")) == ""), 1),
        "unwatched_film": when(in_catalogue & (coalesce("watches", lit(0)) == 0), 1),
    }
    totals = (
        coalesce(F.sum(count), lit(0)).alias(check_name)
        for check_name, count in checks.items()
    )
    return (
        rating_stats.join(catalogue, "movie_id", "full")
        .agg(*totals)
        .unpivot([], list(checks), "check_name", "faults")
    )


AUDIT_INPUTS_SQL = f"""
WITH {sql.WATCHES}, {sql.CATALOGUE}
SELECT 'null_key' AS check_name, count(*) AS faults FROM ratings WHERE user_id IS NULL OR movie_id IS NULL
UNION ALL SELECT 'repeated_watch', (SELECT count(*) FROM identified) - count(*) FROM watches
UNION ALL SELECT 'unknown_film', count(movie_id) FROM ratings ANTI JOIN catalogue USING (movie_id)
UNION ALL SELECT 'bad_rating', count(*) FROM ratings WHERE rating IS NULL OR rating NOT BETWEEN 0.5 AND 5
UNION ALL SELECT 'bad_time', count(*) FROM ratings WHERE rated_at IS NULL OR rated_at <= 0
UNION ALL SELECT 'null_film_id', count(*) FROM movies WHERE movie_id IS NULL
UNION ALL SELECT 'repeated_film_id', count(movie_id) FROM (SELECT movie_id FROM movies GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'untitled_film', count(*) FROM catalogue WHERE title IS NULL OR title = ''
UNION ALL SELECT 'unwatched_film', count(*) FROM catalogue ANTI JOIN watches USING (movie_id)"""
