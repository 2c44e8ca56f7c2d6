"""An item-based collaborative filtering model (Deshpande and Karypis, 2004).

Each watched film contributes a weighted vote to the films that its viewers watch more often than other users do, and a
smaller popularity term is added to each score. Both are raised to a power, so that one strong link outweighs many weak
ones (case amplification; Breese et al., 1998).
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    desc,
    explode,
    lit,
    sequence,
    sort_array,
    try_divide,
)

from doublebill import operators as ops
from doublebill.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_size,
    spread,
)
from doublebill.settings import validate_arguments
from doublebill.sources.store import Store, Table

LINKS_TABLE = Table("links", "antecedent long, movie_id long, vote double")
POPULARITY_TABLE = Table("chart", "movie_id long, place long, popular_vote double")

LINK_POWER = 2
POPULARITY_POWER = 3
# Pseudo-count added to the antecedent's support, so that chance co-occurrences of rare films do not form strong links.
SHRINKAGE = 3
# Approximate number of votes that a task aggregates at a time.
VOTE_BATCH_SIZE = 50_000


class NeighbourModel(NamedTuple):
    """Weighted film-to-film ``links``, and a ``chart`` of each film's popularity rank and popularity score."""

    links: MaterializedTable
    chart: MaterializedTable

    @classmethod
    @validate_arguments
    def fit(cls, watches: DataFrame, store: Store, min_gain: float) -> "NeighbourModel":
        """Fit the model and write it to the store's open commit.

        A film links to another if it raises the probability of watching that film by at least ``min_gain``.
        """
        n_users = lit(ops.count_users(watches))
        popularity = materialize_with_size(
            ops.popularity_chart(watches).withColumn(
                "reach", try_divide("support", n_users)
            )
        )
        scored_pairs = (
            ops.mine_pairs(watches, min_support=2)
            .scored()
            .withColumnRenamed("consequent", "movie_id")
        )
        gain = (F.col("pair_support") - 1) / (
            F.col("antecedent_support") + SHRINKAGE
        ) - F.col("reach")
        links = scored_pairs.join(popularity.lookup, "movie_id").filter(
            gain >= min_gain
        )
        store.replace(LINKS_TABLE, links.withColumn("vote", gain**LINK_POWER))
        store.replace(
            POPULARITY_TABLE,
            popularity.table.withColumn(
                "popular_vote", F.col("reach") ** POPULARITY_POWER
            ),
        )
        return cls.load(store)

    @classmethod
    def load(cls, store: Store) -> "NeighbourModel":
        """Load a fitted model from the store."""
        return cls(
            materialize_with_size(store.read(LINKS_TABLE)),
            materialize_with_size(store.read(POPULARITY_TABLE)),
        )

    @property
    def is_small(self) -> bool:
        """Whether the model is small enough to broadcast."""
        return self.links.is_small and self.chart.is_small

    def recommend(self, watches: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` unseen films by ``score`` for each user.

        An unlinked film is scored on popularity alone, so the only candidates besides the linked films are the
        ``k + basket_size`` most popular ones. Votes are aggregated in the partition that holds the user's watches.
        """
        if self.is_small:
            return self.recommend_to_baskets(self.baskets(watches), k)
        return self._recommend_by_joins(watches, k)

    def baskets(self, watches: DataFrame) -> DataFrame:
        """Collect the popularity ranks of each user's films into ``places``, omitting films unknown to the model."""
        ranked_watches = watches.join(self.chart.lookup, "movie_id", "left").select(
            "user_id", "place"
        )
        by_user = spread(ranked_watches, "user_id", load=watches.count()).groupBy(
            "user_id"
        )
        return by_user.agg(sort_array(collect_list("place")).alias("places"))

    def recommend_to_baskets(self, baskets: DataFrame, k: int) -> DataFrame:
        """Broadcast a small model and return the top ``k`` unseen films for each row of :meth:`baskets`.

        Columns other than ``places`` are passed through. Votes are summed in NumPy and never exploded into rows.
        """
        broadcast_model = baskets.sparkSession.sparkContext.broadcast(_Votes.of(self))

        def recommend_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    broadcast_model.value.best(chunk, k)
                    for chunk in broadcast_model.value.portions(batch, k)
                )

        output_schema = (
            baskets.drop("places")
            .schema.add("rank", "long")
            .add("movie_id", "long")
            .add("score", "double")
        )
        return baskets.mapInArrow(recommend_partition, output_schema)

    def _recommend_by_joins(self, watches: DataFrame, k: int) -> DataFrame:
        """Compute recommendations with joins, which works for a model of any size."""
        by_user = spread(watches, "user_id", load=watches.count() * k)
        linked = by_user.withColumnRenamed("movie_id", "antecedent").join(
            self.links.lookup, "antecedent"
        )
        candidate_ranks = explode(sequence(lit(0), F.col("basket_size") + k - 1))
        popular = (
            ops.basket_sizes(by_user)
            .withColumn("place", candidate_ranks)
            .join(self.chart.lookup, "place")
        )
        candidates = (
            linked.select(*ops.WATCH, "vote", lit(False).alias("seen"))
            .union(popular.select(*ops.WATCH, lit(0.0), lit(False)))
            .union(by_user.select(*ops.WATCH, lit(0.0), lit(True)))
        )
        totals = candidates.groupBy(*ops.WATCH).agg(
            F.sum("vote").alias("votes"), bool_or("seen").alias("seen")
        )
        unseen = totals.filter(~F.col("seen")).join(self.chart.lookup, "movie_id")
        scored = unseen.withColumn("score", F.col("votes") + F.col("popular_vote"))
        ranked = ops.top_per_group(scored, "user_id", [desc("score"), "place"], k)
        return ranked.select("user_id", "rank", "movie_id", "score")


class _Votes(NamedTuple):
    """The model as NumPy arrays, with films indexed by popularity rank.

    Links are stored in CSR layout: those of rank ``p`` occupy the slice ``bounds[p]:bounds[p + 1]``.
    """

    films: np.ndarray
    popular: np.ndarray
    bounds: np.ndarray
    targets: np.ndarray
    votes: np.ndarray

    @classmethod
    def of(cls, model: NeighbourModel) -> "_Votes":
        popularity = model.chart.table.toArrow().sort_by("place")
        links = model.links.table.toArrow()
        film_ids = popularity["movie_id"].to_numpy()
        id_order = np.argsort(film_ids)
        sources, targets = (
            id_order[film_ids[id_order].searchsorted(links[col])]
            for col in ("antecedent", "movie_id")
        )
        order = np.lexsort((targets, sources))
        offsets = sources[order].searchsorted(np.arange(len(film_ids) + 1))
        return cls(
            film_ids,
            popularity["popular_vote"].to_numpy(),
            offsets,
            targets[order],
            links["vote"].to_numpy()[order],
        )

    def portions(self, baskets: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Split baskets into batches that each produce about ``VOTE_BATCH_SIZE`` votes."""
        basket_indices = baskets["places"].value_parent_indices().to_numpy()
        seen = baskets["places"].flatten().to_numpy()
        vote_counts = (
            np.bincount(
                basket_indices,
                self.bounds[seen + 1] - self.bounds[seen] + 2,
                len(baskets),
            )
            + k
        )
        _, batch_starts = np.unique(
            np.cumsum(vote_counts) // VOTE_BATCH_SIZE, return_index=True
        )
        return (
            baskets[start:stop]
            for start, stop in pairwise([*batch_starts.tolist(), len(baskets)])
        )

    def best(self, baskets: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` unseen films per basket. Each (basket, film) pair is encoded as one integer key."""
        basket_sizes = baskets["places"].value_lengths().to_numpy()
        seen = baskets["places"].flatten().to_numpy()
        stride = max(len(self.films), 1)
        basket_offsets = np.arange(len(baskets)) * stride
        base_keys = np.repeat(basket_offsets, basket_sizes)
        degrees = self.bounds[seen + 1] - self.bounds[seen]
        link_indices = _concat_ranges(self.bounds[seen], degrees)
        popular_keys = _concat_ranges(
            basket_offsets, np.minimum(basket_sizes + min(k, stride), len(self.films))
        )
        keys = np.concatenate(
            [
                np.repeat(base_keys, degrees) + self.targets[link_indices],
                popular_keys,
                base_keys + seen,
            ]
        )
        weights = np.concatenate(
            [
                self.votes[link_indices],
                np.zeros(len(popular_keys)),
                np.full(len(seen), -np.inf),
            ]
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        basket_indices, film_indices = np.divmod(unique_keys, stride)
        scores = np.bincount(inverse, weights) + self.popular[film_indices]
        ranks = (
            np.arange(len(unique_keys))
            - unique_keys.searchsorted(basket_offsets)[basket_indices]
            + 1
        )
        order = np.lexsort((-scores, basket_indices))
        is_top_k = (ranks <= k) & np.isfinite(scores[order])
        top_indices = order[is_top_k]
        passthrough = baskets.drop_columns("places").take(basket_indices[top_indices])
        results = {
            "rank": ranks[is_top_k],
            "movie_id": self.films[film_indices[top_indices]],
            "score": scores[top_indices],
        }
        return pa.record_batch(
            dict(zip(passthrough.schema.names, passthrough.columns)) | results
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


@validate_arguments
def evaluate_gain_thresholds(
    validation: ops.Holdout, min_gains: Sequence[float], k: int
) -> dict[float, int]:
    """Count the held-out watches in the top ``k`` recommendations at each threshold. Pairs are mined only once."""
    store = Store(validation.training.sparkSession)
    with store.commit("fit"):
        base_model = NeighbourModel.fit(validation.training, store, min(min_gains))
    if base_model.is_small:
        # Join the held-out film to each basket up front to avoid a shuffle per threshold.
        targets = validation.held_out.withColumnRenamed("movie_id", "target")
        baskets = materialize(
            base_model.baskets(validation.training).join(targets, "user_id")
        )

    def count_hits(min_gain: float) -> int:
        filtered_links = base_model.links.table.filter(
            F.col("vote") >= min_gain**LINK_POWER
        )
        model = base_model._replace(
            links=replace(base_model.links, table=filtered_links)
        )
        if model.is_small:
            return (
                model.recommend_to_baskets(baskets, k)
                .filter(F.col("movie_id") == F.col("target"))
                .count()
            )
        return (
            model.recommend(validation.training, k)
            .join(validation.held_out, ops.WATCH)
            .count()
        )

    return {min_gain: count_hits(min_gain) for min_gain in min_gains}
