"""Quality scoring by k-nearest-neighbour (k-NN) voting over labelled texts.

The labelled examples are embedded as latent-semantic vectors and broadcast. Each block of documents is multiplied by
the full example matrix, so cosine similarities are exact. The score is the similarity-weighted mean label of the
nearest examples.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from doublebill.functions.numbers import deterministic_uniform
from doublebill.llm.latent import Terms, select_top_terms, embed, fit_basis, iter_blocks
from doublebill.llm.texts import map_texts, build_row_key, text_or_empty
from doublebill.llm.vectors import lists_to_matrix
from doublebill.operators.skew import join_evenly
from doublebill.scratch import lookup, materialize, materialize_with_size, spread

# The model is broadcast to every executor, so settings that could exceed this size are rejected.
MAX_MODEL_BYTES = 64 << 20
# Decimal precision of similarities and scores. Further digits would depend on the other texts in a block.
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class QualityModel:
    """A latent space, the unit vectors of the ``examples`` in it, and their ``labels`` from 0 to 1."""

    terms: Terms
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def score(self, spark: SparkSession, text: Column | str, neighbours: int) -> Column:
        """Return a column with the k-NN quality score of the full text."""
        if neighbours < 1:
            raise ValueError("neighbours must be at least 1")
        broadcast_model = spark.sparkContext.broadcast(
            (*self.terms, self.basis, self.examples, self.labels)
        )

        def score_texts(texts: list[str]) -> np.ndarray:
            slots, idf, basis, examples, labels = broadcast_model.value
            similarities = (
                embed(block, Terms(slots, idf), basis) @ examples.T
                for block in iter_blocks(texts)
            )
            return np.concatenate(
                [predict_knn(block, labels, neighbours) for block in similarities]
            )

        return map_texts(score_texts, text, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 64,
    terms_per_family: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model from documents and a table of their ids and ``quality`` labels, where 0 means low quality.

    Terms and their frequencies come from all of ``docs``. The latent space and k-NN examples come from at most
    ``max_examples`` labelled texts, sampled by text hash. Duplicate texts are merged into one example with their mean
    label. Null ids, null labels and examples without words are dropped.
    """
    if min(max_examples, dimensions, terms_per_family) < 1:
        raise ValueError(
            "max_examples, dimensions and terms_per_family must be positive"
        )
    if 8 * (dimensions + 2) * (max_examples + 2 * terms_per_family) > MAX_MODEL_BYTES:
        raise ValueError(
            "the model would be too large to broadcast; choose fewer examples, dimensions or terms"
        )
    terms = select_top_terms(docs, terms_per_family, text_col)
    examples = materialize(
        _sample_training_examples(docs, labels, max_examples, id_col, text_col)
    )
    basis = fit_basis(examples, terms, dimensions)
    vector = map_texts(
        lambda texts: [
            row for block in iter_blocks(texts) for row in embed(block, terms, basis)
        ],
        "text",
        "array<double>",
    )
    embedded_examples = (
        examples.select("text_hash", vector.alias("vector"), "label")
        .toArrow()
        .sort_by("text_hash")
    )
    vectors = (
        lists_to_matrix(embedded_examples["vector"])
        if basis.size
        else np.zeros((len(embedded_examples), 0))
    )
    has_words = vectors.any(axis=1)
    return QualityModel(
        terms,
        basis,
        vectors[has_words],
        embedded_examples["label"].to_numpy()[has_words],
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with values from 0 to 1, replacing any existing one. Does not shuffle.

    The score is the mean label of the ``neighbours`` most similar examples, including ties, weighted by cosine
    similarity; only positive similarities count. Texts that are null, have no words or resemble no example score 0.
    Texts are never truncated, duplicate rows get the same score, and empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "score", model.score(docs.sparkSession, text_col, neighbours)
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.7,
    neighbours: int = 7,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, preserving all columns."""
    return docs.filter(
        model.score(docs.sparkSession, text_col, neighbours) >= threshold
    )


def predict_knn(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the weighted mean label of the nearest examples for each row of a cosine similarity matrix."""
    if not len(labels):
        return np.zeros(len(similarities))
    kth = max(len(labels) - neighbours, 0)
    tolerance = 10.0**-SCORE_DECIMALS
    cutoffs = np.maximum(
        np.partition(similarities, kth)[:, [kth]] - tolerance, tolerance
    )
    text_indices, example_indices = np.divmod(
        np.flatnonzero(similarities >= cutoffs), len(labels)
    )
    weights = similarities[text_indices, example_indices]
    weighted_sum, total_weight = (
        np.bincount(text_indices, values, len(similarities))
        for values in (weights * labels[example_indices], weights)
    )
    return (weighted_sum / np.where(total_weight > 0, total_weight, 1)).round(
        SCORE_DECIMALS
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, id_col: str, text_col: str
) -> DataFrame:
    """Sample up to ``limit`` distinct labelled texts. Sampling uses hashes, so only the sampled texts are shuffled."""
    texts = docs.select(
        build_row_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )
    texts = texts.select("key.*", "text")
    labels_by_id = labels.select(
        col(id_col).alias("id"),
        col("quality").cast("boolean").cast("int").alias("label"),
    )
    labels_by_id = materialize_with_size(
        labels_by_id.dropna().groupBy("id").agg(avg("label").alias("label"))
    )
    hashes = join_evenly(texts.drop("text").dropna(), labels_by_id, "id")
    hashes = materialize_with_size(
        hashes.groupBy("text_hash").agg(avg("label").alias("label"))
    )
    sample_key = deterministic_uniform("text_hash", 0)
    candidates = hashes.table.filter(sample_key * hashes.rows < 2 * limit + 100)
    sampled = texts.join(
        lookup(candidates.orderBy(sample_key, "text_hash").limit(limit)), "text_hash"
    )
    return spread(sampled.select("text_hash", "text", "label").distinct(), "text_hash")
