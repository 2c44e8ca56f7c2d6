"""Jobs that fit a model, save it to ``output`` and evaluate it on held-out data."""

import logging
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, sqrt

from doublebill import operators as ops
from doublebill.learning.clustering import segment_users
from doublebill.learning.factors import embed_films, compute_singular_vectors
from doublebill.learning.neighbour_model import NeighbourModel, evaluate_gain_thresholds
from doublebill.learning.propensity import PropensityModel
from doublebill.learning.rating_model import RatingModel
from doublebill.plans.inputs import (
    load_all_frequent_pairs,
    load_all_timed_watches,
    load_all_watches,
)
from doublebill.scratch import lookup, materialize, scaled_partition_settings
from doublebill.settings import MIN_SUPPORT, validate_arguments
from doublebill.sources.data_folder import read_table
from doublebill.sources.store import Store, Table
from doublebill.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

HIT_RATES = Table(
    "report", "method string, tested long, served long, hits long, hit_rate double"
)
TUNING = Table("tuning", "min_gain double, hits long, chosen boolean")
RATING_ERRORS = Table("report", "tested long, model_rmse double, film_mean_rmse double")
PROPENSITY_ERRORS = Table(
    "report", "tested long, squared_error double, area_under_roc double"
)
CENTROIDS = Table("centres", "segment long, users long, movie_id long, weight double")


@validate_arguments
def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    min_gains: Sequence[float] = (0.05, 0.1, 0.2),
    output: str | None = None,
) -> DataFrame:
    """Fit a neighbour model and recommend ``k`` unwatched movies to every user, even where no rule applies.

    Each user's last watch is held out as the test set. The ``report`` table compares the model's hit rate with a
    popularity baseline. The gain threshold (how much one movie must raise the probability of another to count) is
    selected from ``min_gains`` on a validation set of each user's last training watch. The ``tuning`` table records
    the trials. The test set is not used for tuning.
    """
    ratings = read_table(spark, data_dir, "ratings")
    holdout = ops.hold_out_last(ratings)
    hits_by_gain = evaluate_gain_thresholds(
        ops.hold_out_last(holdout.training_log, repeats=False), min_gains, k
    )
    min_gain = max(hits_by_gain, key=lambda gain: (hits_by_gain[gain], gain))
    store = Store(spark, output)
    with store.commit("fit"):
        trials = [(gain, hits, gain == min_gain) for gain, hits in hits_by_gain.items()]
        store.replace(TUNING, create_small_dataframe(spark, trials, TUNING.schema))
        model = NeighbourModel.fit(holdout.training, store, min_gain)
        recommendations = materialize(model.recommend(holdout.training, k))
        hit_rates = {
            "model": ops.hit_rate(recommendations, holdout.held_out),
            "popular": ops.popularity_hit_rate(holdout, model.chart, k),
        }
        with scaled_partition_settings(spark, recommendations.count()):
            _report_metrics(store, HIT_RATES, ops.labelled_union("method", hit_rates))
    return recommendations


@validate_arguments
def predict_ratings(
    spark: SparkSession, data_dir: str, folds: int = 5, output: str | None = None
) -> DataFrame:
    """Fit a model that predicts a user's rating of a movie, for ranking recommendations.

    Ratings whose ``line_no`` is divisible by ``folds`` are held out and returned with their predictions. The ``report``
    table compares the model's RMSE on them with a per-movie mean baseline.
    """
    latest_ratings = materialize(
        ops.current_ratings(read_table(spark, data_dir, "ratings"))
    )
    is_test = col("line_no") % folds == 0
    training = latest_ratings.filter(~is_test)
    store = Store(spark, output)
    with store.commit("fit"):
        model = RatingModel.fit(training, store)
        predictions = materialize(
            model.predict(latest_ratings.filter(is_test).drop("line_no"))
        )
        movie_means = lookup(
            training.groupBy("movie_id").agg(avg("rating").alias("film_mean"))
        )
        pred_cols = {
            "model_rmse": col("prediction"),
            "film_mean_rmse": coalesce("film_mean", lit(model.mean)),
        }
        rmse_cols = (
            sqrt(avg((pred - col("rating")) ** 2)).alias(name)
            for name, pred in pred_cols.items()
        )
        with_baseline = predictions.join(movie_means, "movie_id", "left")
        _report_metrics(
            store,
            RATING_ERRORS,
            with_baseline.agg(count("*").alias("tested"), *rmse_cols),
        )
    return predictions


@validate_arguments
def watch_propensity(
    spark: SparkSession, data_dir: str, folds: int = 5, output: str | None = None
) -> DataFrame:
    """Predict the probability that a user watches the most popular movie, using their other watches as features.

    Users whose ID is divisible by ``folds`` are held out and returned with their probabilities. The ``report`` table
    contains the mean squared error and ROC AUC for those users.
    """
    watches = load_all_watches(spark, data_dir)
    top_movie = ops.item_support(watches).orderBy(desc("support"), "movie_id").first()
    is_test = col("user_id") % folds == 0
    store = Store(spark, output)
    with store.commit("fit"):
        model = PropensityModel.fit(
            watches.filter(~is_test), top_movie.movie_id if top_movie else 0, store
        )
        predictions = materialize(model.predict(watches.filter(is_test)))
        labelled = predictions.withColumn("label", col("watched_target").cast("double"))
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(labelled)
        mse = avg((col("probability") - col("label")) ** 2).alias("squared_error")
        metrics = labelled.agg(
            count("*").alias("tested"), mse, lit(roc_auc).alias("area_under_roc")
        )
        _report_metrics(store, PROPENSITY_ERRORS, metrics)
    return predictions


@validate_arguments
def viewer_segments(
    spark: SparkSession,
    data_dir: str,
    num_segments: int = 8,
    min_support: int = MIN_SUPPORT,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Cluster users into segments by the frequent movies they watched, and save each segment's centroid and size."""
    watches = load_all_watches(spark, data_dir)
    frequent = ops.frequent_items(ops.item_support(watches), min_support)
    assignments, centroids = segment_users(watches, frequent, num_segments, seed)
    store = Store(spark, output)
    with store.commit("fit"):
        store.replace(CENTROIDS, centroids)
    return assignments


@validate_arguments
def watch_matrix_factors(
    spark: SparkSession, data_dir: str, k: int = 8, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the top ``k`` singular vectors of the user-movie matrix, with each movie's loading on them."""
    return compute_singular_vectors(
        load_all_frequent_pairs(spark, data_dir, min_support), k
    )


@validate_arguments
def film_embeddings(
    spark: SparkSession, data_dir: str, k: int = 24, reach: int = 5
) -> DataFrame:
    """Learn movie embeddings from watch sequences, so that movies watched in similar contexts have similar vectors.

    The vectors have ``k`` dimensions and unit norm, so their dot product is their cosine similarity. Every movie that
    co-occurs with another in a user's timestamped watches gets an embedding, regardless of its support.
    """
    return embed_films(load_all_timed_watches(spark, data_dir), k, reach)


def _report_metrics(store: Store, table: Table, metrics: DataFrame) -> None:
    for row in store.replace(table, metrics).collect():
        log.info("held-out test: %s", row.asDict())
