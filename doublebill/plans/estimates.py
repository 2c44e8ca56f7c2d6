"""Approximate jobs that accept a documented error in exchange for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doublebill import operators as ops
from doublebill.scratch import MaterializedTable, materialize, materialize_with_size
from doublebill.settings import MIN_CONFIDENCE, validate_arguments
from doublebill.sources.data_folder import read_table
from doublebill.sources.store import Store, Table

SKETCHES = Table("audience_sketches", "movie_id long, sketch binary")

# Sketch estimates are filtered at this fraction of the target threshold, more than ten standard errors below it.
SKETCH_MARGIN = 0.75


def approx_item_support(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct viewers per film, with about 1% error, using mergeable sketches.

    The sketches are stored in ``output``. Each new batch is merged in without rereading earlier batches, and merging
    a batch is idempotent.
    """
    store = Store(spark, output)
    batch_sketches = ops.audience_sketches(read_table(spark, data_dir, "ratings"))
    with store.commit("delivery"):
        merged = store.replace(
            SKETCHES,
            ops.merge_sketches(store.read(SKETCHES).unionByName(batch_sketches)),
        )
    return ops.estimate_support(merged)


@validate_arguments
def approx_rolling_audience(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Estimate distinct viewers per film and month over a trailing window by merging monthly sketches."""
    return ops.rolling_audience(read_table(spark, data_dir, "ratings"), months)


@validate_arguments
def approx_top_pairs(
    spark: SparkSession, data_dir: str, min_reach: float = 0.01
) -> DataFrame:
    """Find the most frequently co-watched film pairs without counting every pair.

    Returns every pair watched by at least ``min_reach`` of all users, and none below half that threshold. Sketches
    select the candidate films, and only their ratings are shuffled. The number of candidates is bounded by the mean
    basket size divided by ``min_reach``, regardless of catalogue size.
    """
    ratings = read_table(spark, data_dir, "ratings")
    films, threshold = _estimate_popular_films(ratings, SKETCH_MARGIN * min_reach)
    pairs = ops.pair_counts(
        ops.distinct_watches(ops.restrict_to_items(ratings, films.lookup)),
        longest=films.rows,
    )
    return pairs.filter(col("pair_support") >= threshold).withColumnRenamed(
        "pair_support", "pair_estimate"
    )


@validate_arguments
def approx_rules(
    spark: SparkSession,
    data_dir: str,
    min_reach: float = 0.01,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine an approximate rule set over the films watched by at least ``min_reach`` of all users.

    Sketches select the films, so only their ratings are shuffled. Reach estimates have a relative standard error under
    2%, so a film that close to ``min_reach`` may be included or excluded. All viewers of the selected films are
    counted, so the confidence values are exact.
    """
    ratings = read_table(spark, data_dir, "ratings")
    films, _ = _estimate_popular_films(ratings, min_reach)
    watches = materialize(
        ops.distinct_watches(ops.restrict_to_items(ratings, films.lookup))
    )
    rules = ops.mine_pairs(watches, min_support=0).rules(min_confidence)
    return rules.select(*ops.RULE, col("confidence").alias("confidence_estimate"))


def _estimate_popular_films(
    ratings: DataFrame, min_reach: float
) -> tuple[MaterializedTable, float]:
    """Return films with an estimated reach of at least ``min_reach``, and the equivalent support threshold."""
    sketches = materialize(ops.audience_sketches(ratings))
    threshold = min_reach * ops.estimate_users(sketches)
    return (
        materialize_with_size(
            ops.estimate_support(sketches).filter(col("support_estimate") >= threshold)
        ),
        threshold,
    )


@validate_arguments
def sample_viewers(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Deterministically sample users with their full baskets, as an unbiased alternative to the first N users."""
    return ops.distinct_watches(
        ops.sample_users(read_table(spark, data_dir, "ratings"), share, seed)
    )


@validate_arguments
def approx_similar_films(
    spark: SparkSession, data_dir: str, min_support: int = 20, min_jaccard: float = 0.3
) -> DataFrame:
    """Find films whose audiences have high Jaccard similarity, including the long tail, without counting all pairs."""
    return ops.similar_audiences(
        read_table(spark, data_dir, "ratings"), min_support, min_jaccard
    )


@validate_arguments
def approx_nearest_viewer(
    spark: SparkSession,
    data_dir: str,
    min_films: int = 10,
    min_jaccard: float = 0.5,
    extra_trees: int = 0,
) -> DataFrame:
    """Find each active user's approximate nearest neighbour by viewing history, without an all-pairs comparison."""
    ratings = ops.identified(read_table(spark, data_dir, "ratings"))
    return ops.nearest_users(ratings, min_films, min_jaccard, extra_trees)
