"""Predict ratings as the global mean plus a film bias and a user bias (Koren, 2010)."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, rint

from doublebill.operators import HIGHEST_RATING, LOWEST_RATING
from doublebill.scratch import lookup, materialize_with_size
from doublebill.sources.store import Store, Table
from doublebill.sources.tables import create_small_dataframe

GLOBAL_MEAN_TABLE = Table("mean", "mean double")
FILM_BIAS_TABLE = Table("film_offsets", "movie_id long, film_offset double")
USER_BIAS_TABLE = Table("user_offsets", "user_id long, user_offset double")

# Pseudo-count added to each rating count, which shrinks biases estimated from few ratings towards zero.
DAMPING = 3
NUM_ITERATIONS = 2
# Sums use fixed-point integers, so the model does not depend on the order in which tasks finish.
_FIXED_POINT_SCALE = 10_000


class RatingModel(NamedTuple):
    """The global mean rating and the film and user bias tables."""

    mean: float
    films: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, store: Store) -> "RatingModel":
        """Alternately fit film and user biases to the residuals, and write the model to the store's open commit."""
        total, count = ratings.agg(
            _fixed_point_sum(col("rating")), F.count("*")
        ).first()
        mean = total / count if count else (LOWEST_RATING + HIGHEST_RATING) / 2
        with_user_bias = ratings.withColumn("user_offset", lit(0.0))
        for _ in range(NUM_ITERATIONS):
            film_biases = materialize_with_size(
                _compute_biases(
                    with_user_bias, "movie_id", mean + col("user_offset"), "film_offset"
                )
            )
            with_film_bias = ratings.join(film_biases.lookup, "movie_id")
            user_biases = materialize_with_size(
                _compute_biases(
                    with_film_bias, "user_id", mean + col("film_offset"), "user_offset"
                )
            )
            with_user_bias = ratings.join(user_biases.lookup, "user_id")
        store.replace(
            GLOBAL_MEAN_TABLE,
            create_small_dataframe(store.spark, [(mean,)], GLOBAL_MEAN_TABLE.schema),
        )
        store.replace(FILM_BIAS_TABLE, film_biases.table)
        store.replace(USER_BIAS_TABLE, user_biases.table)
        return cls(mean, film_biases.lookup, user_biases.lookup)

    @classmethod
    def load(cls, store: Store) -> "RatingModel":
        """Load a fitted model from the store."""
        return cls(
            store.read(GLOBAL_MEAN_TABLE).first()[0],
            lookup(store.read(FILM_BIAS_TABLE)),
            lookup(store.read(USER_BIAS_TABLE)),
        )

    def predict(self, watches: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, clipped to the rating scale. Unknown users and films have zero bias."""
        with_biases = watches.join(self.films, "movie_id", "left").join(
            self.users, "user_id", "left"
        )
        raw_prediction = (
            self.mean
            + coalesce("film_offset", lit(0.0))
            + coalesce("user_offset", lit(0.0))
        )
        prediction = greatest(
            lit(LOWEST_RATING), least(lit(HIGHEST_RATING), raw_prediction)
        )
        return with_biases.select(*watches.columns, prediction.alias("prediction"))


def _compute_biases(
    ratings: DataFrame, key_col: str, baseline: Column, output_col: str
) -> DataFrame:
    return ratings.groupBy(key_col).agg(
        (_fixed_point_sum(col("rating") - baseline) / (F.count("*") + DAMPING)).alias(
            output_col
        )
    )


def _fixed_point_sum(values: Column) -> Column:
    return F.sum(rint(values * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE
