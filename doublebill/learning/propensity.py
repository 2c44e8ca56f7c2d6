"""Predict how likely a user is to watch a target film, using logistic regression on the other films they watched."""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, collect_list, lit, sort_array

from doublebill import operators as ops
from doublebill.functions.vectors import sparse_vector
from doublebill.scratch import MaterializedTable, materialize, materialize_with_size
from doublebill.sources.store import Store, Table
from doublebill.sources.tables import create_small_dataframe

TARGET_TABLE = Table("target", "movie_id long")
FEATURE_INDEX_TABLE = Table("slots", "movie_id long, movie_idx long")
REGRESSION = "regression"

# Precision of the Gaussian prior on each film's weight. The regularization weakens as the number of users grows.
PRIOR_PRECISION = 8.0
TOLERANCE = 1e-4


class PropensityModel(NamedTuple):
    """The target film, the feature index of every other film (``slots``), and the fitted logistic regression."""

    target: int
    slots: MaterializedTable
    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, watches: DataFrame, target: int, store: Store) -> "PropensityModel":
        """Fit the model on all users and films in ``watches`` and write it to the store's open commit."""
        other_films = (
            watches.select("movie_id").distinct().filter(col("movie_id") != target)
        )
        feature_index = materialize_with_size(
            store.replace(FEATURE_INDEX_TABLE, ops.index_items(other_films))
        )
        user_examples = _build_training_examples(watches, target, feature_index).select(
            col("watched_target").cast("double"), "features"
        )
        # One all-zero example per class keeps the odds finite when all users have the same label or there are no users.
        pseudo_examples = store.spark.range(2, numPartitions=1).select(
            "id", _build_feature_vector(feature_index, array().cast("array<int>"))
        )
        examples = materialize(user_examples.union(pseudo_examples))
        regression = LogisticRegression(
            labelCol="watched_target",
            regParam=PRIOR_PRECISION / examples.count(),
            standardization=False,
            tol=TOLERANCE,
        ).fit(examples)
        store.replace(
            TARGET_TABLE,
            create_small_dataframe(store.spark, [(target,)], TARGET_TABLE.schema),
        )
        path = store.new_path(REGRESSION)
        regression.save(path)
        # Reload the model to drop its training summary. The summary references the SparkSession, which cannot be
        # serialized for tasks once it has observed metrics.
        return cls(target, feature_index, LogisticRegressionModel.load(path))

    @classmethod
    def load(cls, store: Store) -> "PropensityModel":
        """Load a fitted model from the store."""
        (path,) = store.paths(REGRESSION)
        return cls(
            store.read(TARGET_TABLE).first()[0],
            materialize_with_size(store.read(FEATURE_INDEX_TABLE)),
            LogisticRegressionModel.load(path),
        )

    def predict(self, watches: DataFrame) -> DataFrame:
        """Return each user's ``watched_target`` label and the ``probability`` predicted from their other films."""
        scored = self.regression.transform(
            _build_training_examples(watches, self.target, self.slots)
        )
        return scored.select(
            "user_id",
            "watched_target",
            vector_to_array("probability")[1].alias("probability"),
        )


def _build_training_examples(
    watches: DataFrame, target: int, feature_index: MaterializedTable
) -> DataFrame:
    active_indices = sort_array(collect_list("movie_idx"))
    return (
        watches.join(feature_index.lookup, "movie_id", "left")
        .groupBy("user_id")
        .agg(
            bool_or(col("movie_id") == target).alias("watched_target"),
            _build_feature_vector(feature_index, active_indices),
        )
    )


def _build_feature_vector(
    feature_index: MaterializedTable, active_indices: Column
) -> Column:
    return sparse_vector(
        lit(max(feature_index.rows, 1)), active_indices, lit(1.0)
    ).alias("features")
