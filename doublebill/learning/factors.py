"""Film embeddings from the leading eigenvectors of film-by-film matrices.

User data is scanned once to count pairs. All subsequent work depends only on the films.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
)

from doublebill import operators as ops
from doublebill.functions.measures import expected_overlap
from doublebill.functions.numbers import deterministic_uniform
from doublebill.functions.vectors import dot, multiply_by_matrix
from doublebill.scratch import materialize, materialize_with_size
from doublebill.settings import validate_arguments

# Minimum basis size, and basis vectors per requested eigenvector. Oversampling speeds up convergence.
MIN_BASIS_SIZE = 32
BASIS_PER_VECTOR = 3
MAX_ITERATIONS = 500
# Eigenvalues below this fraction of the largest are treated as numerical noise.
_NOISE_FLOOR = 1e-11
# Additive smoothing for observed and expected pair counts, which limits the weight of a single chance co-occurrence.
SMOOTHING = 2.0


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order of magnitude, and each film's eigenvector components in a ``vector`` column."""

    values: np.ndarray
    vectors: DataFrame


@validate_arguments
def compute_top_eigenpairs(matrix: DataFrame, k: int, tolerance: float) -> Eigenpairs:
    """Compute the ``k`` dominant non-zero eigenpairs of a symmetric matrix given as ``(movie_id, other, value)`` rows.

    Uses subspace iteration with a Rayleigh-Ritz step. The matrix and vectors stay distributed; only the small Gram
    matrix is collected to the driver. Stops when each residual, relative to its eigenvalue, is within ``tolerance``.
    """
    basis_size = max(MIN_BASIS_SIZE, k * BASIS_PER_VECTOR)
    random_vector = transform(
        sequence(lit(1), lit(basis_size)),
        lambda i: deterministic_uniform(struct("movie_id", i), 0) - 0.5,
    )
    films = materialize_with_size(
        matrix.select("movie_id").distinct().withColumn("vector", random_vector)
    )
    if not films.rows:
        return Eigenpairs(np.empty(0), films.table)
    basis = films.table
    for _ in range(MAX_ITERATIONS):
        terms = matrix.join(
            films.as_lookup(basis).withColumnRenamed("movie_id", "other"), "other"
        )
        images = terms.groupBy("movie_id").agg(
            _weighted_sum("vector", basis_size).alias("image")
        )
        joined_df = materialize(images.join(films.as_lookup(basis), "movie_id"))
        eigenvalues, coeffs, image_norms = _compute_ritz_pairs(
            _compute_gram_matrix(joined_df, basis_size)
        )
        rank = min(k, len(eigenvalues))
        if np.all(
            image_norms[:rank] ** 2 <= (1 + tolerance**2) * eigenvalues[:rank] ** 2
        ):
            vector = multiply_by_matrix(col("vector"), coeffs[:, :rank])
            return Eigenpairs(
                eigenvalues[:rank],
                materialize(joined_df.select("movie_id", vector.alias("vector"))),
            )
        basis = joined_df.select(
            "movie_id",
            multiply_by_matrix(col("image"), coeffs / image_norms).alias("vector"),
        )
        basis_size = len(eigenvalues)
    raise RuntimeError(
        f"the eigenvectors did not settle within {MAX_ITERATIONS} passes"
    )


@validate_arguments
def compute_singular_vectors(
    mined: ops.FrequentPairs, k: int, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each film's ``loading`` on the top ``k`` right singular vectors of the binary user-by-film matrix.

    For that matrix ``A``, ``A.T @ A`` is the matrix of pair counts with the film supports on the diagonal.
    """
    diagonal = mined.films.table.select(
        "movie_id", col("movie_id").alias("other"), col("support").alias("value")
    )
    eigenvalues, eigenvectors = compute_top_eigenpairs(
        diagonal.union(ops.both_directions(materialize(mined.pairs))), k, tolerance
    )
    singular_values = lit(np.sqrt(eigenvalues).tolist()).cast("array<double>")
    return eigenvectors.select(
        "movie_id", posexplode("vector").alias("place", "loading")
    ).select(
        (col("place") + 1).cast("long").alias("component"),
        "movie_id",
        singular_values[col("place")].alias("singular_value"),
        "loading",
    )


@validate_arguments
def embed_films(
    timed: DataFrame, k: int, reach: int, tolerance: float = 0.005
) -> DataFrame:
    """Compute a ``k``-dimensional unit ``vector`` per film from co-occurrences within a window of ``reach`` steps.

    Factorizes the positive pointwise mutual information (PPMI) matrix, as skip-gram training does implicitly (Levy and
    Goldberg, 2014), but needs only one pass over the users. Only films with no co-occurrences lack an embedding.
    Embeddings are unreliable for films that co-occur with just a few isolated films.
    """
    transitions = ops.next_films(timed, reach)
    pair_key = least("from_movie", "to_movie").alias("movie_a"), greatest(
        "from_movie", "to_movie"
    ).alias("movie_b")
    cooccurrences = materialize(transitions.groupBy(*pair_key).count())
    by_film = ops.both_directions(cooccurrences).groupBy(
        col("antecedent").alias("movie_id")
    )
    film_totals = materialize_with_size(by_film.agg(F.sum("count").alias("total")))
    grand_total = film_totals.table.agg(F.sum("total")).first()[0] or 0
    pair_stats = ops.with_film_values(
        cooccurrences, film_totals.lookup, "total", total_a="movie_a", total_b="movie_b"
    )
    expected = expected_overlap(col("total_a"), col("total_b"), grand_total)
    pmi = log((col("count") + SMOOTHING) / (expected + SMOOTHING))
    ppmi_df = materialize(
        pair_stats.filter(pmi > 0).select(*ops.PAIR, pmi.alias("value"))
    )
    matrix = ops.both_directions(ppmi_df).toDF("movie_id", "other", "value")
    eigenvalues, eigenvectors = compute_top_eigenpairs(matrix, k, tolerance)
    scaled_df = eigenvectors.withColumn(
        "vector",
        multiply_by_matrix(col("vector"), np.diag(np.sqrt(np.abs(eigenvalues)))),
    )
    scaled_df = scaled_df.withColumn(
        "length", sqrt(dot(col("vector"), col("vector")))
    ).filter(col("length") > 0)
    return scaled_df.select(
        "movie_id", transform("vector", lambda x: x / col("length")).alias("vector")
    )


def _weighted_sum(vector_col: str, size: int) -> Column:
    """Build an aggregate that sums an array column element-wise, weighted by ``value``."""
    return expr(
        "array({})".format(
            ", ".join(f"sum(value * {vector_col}[{i}])" for i in range(size))
        )
    )


def _compute_gram_matrix(df: DataFrame, basis_size: int) -> np.ndarray:
    """Compute the pairwise dot products of the basis vectors and their images, in that order."""
    entries = df.select(
        "vector", "image", posexplode(concat("vector", "image")).alias("place", "value")
    )
    blocks = entries.select(
        "place", "value", posexplode(array("vector", "image")).alias("half", "entries")
    )
    sums = sorted(
        blocks.groupBy("place", "half")
        .agg(_weighted_sum("entries", basis_size))
        .collect()
    )
    return np.array([row[2] for row in sums]).reshape(2 * basis_size, 2 * basis_size)


def _compute_ritz_pairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values, the basis coefficients of each Ritz vector, and the norm of each Ritz vector's image."""
    basis_size = len(gram) // 2
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram[:basis_size, :basis_size])
    is_independent = gram_eigenvalues > _NOISE_FLOOR * gram_eigenvalues.max()
    orthonormal = gram_eigenvectors[:, is_independent] / np.sqrt(
        gram_eigenvalues[is_independent]
    )
    ritz_values, rotation = np.linalg.eigh(
        orthonormal.T @ gram[:basis_size, basis_size:] @ orthonormal
    )
    order = np.argsort(-np.abs(ritz_values))
    order = order[np.abs(ritz_values[order]) > _NOISE_FLOOR * np.abs(ritz_values).max()]
    coeffs = orthonormal @ rotation[:, order]
    squared_norms = np.einsum(
        "ij,ik,kj->j", coeffs, gram[basis_size:, basis_size:], coeffs
    )
    return (
        ritz_values[order],
        coeffs,
        np.sqrt(np.maximum(squared_norms, ritz_values[order] ** 2)),
    )
