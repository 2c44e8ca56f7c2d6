"""PCA whitening of embeddings, with the covariance computed by the polarisation identity.

Values are quantized to an integer grid, so sums are exact and independent of task order. One pass sums the squared
centred values of every dimension and of every pairwise sum of dimensions. Since

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2,

those variances give the full covariance matrix, and because they are exact the subtraction loses no precision. Only
that matrix is collected to the driver for eigendecomposition; no vectors are shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, floor, forall, posexplode, size, transform

from doublebill.llm.arrays import group_indices_by_key
from doublebill.llm.vectors import batch_by_length, matrix_to_lists, lists_to_matrix

# Components below this fraction of the largest variance are indistinguishable from rounding error and are dropped.
LEAST_VARIANCE = 1e-11
# Number of vectors a task processes at a time.
BLOCK_ROWS = 1024
# Arbitrary-precision sums are split into digits of this many bits, which Spark aggregates as longs.
DIGIT_BITS = 32

_LONG_RANGE = 9.2e18
_WHOLE = pa.decimal128(38, 0)
_WHITENED = "dimensions int, n long, deviation decimal(38, 0), whitened array<double>, explained array<double>"


class QuantizationGrid(NamedTuple):
    """A grid that quantizes a value ``c`` to the integer ``floor(steps * c) + shift``."""

    steps: int = 1 << 20
    shift: int = 0

    def holds(self, vector: Column | str) -> Column:
        """Check that a vector is non-empty and that every value is finite and fits in a long once quantized."""
        in_range = forall(
            vector,
            lambda x: F.abs(x.cast("double") * self.steps) + abs(self.shift)
            < _LONG_RANGE,
        )
        return in_range & (size(vector) > 0)

    def points(self, vector: Column | str) -> Column:
        """Quantize a vector to integers. The vector must satisfy :meth:`holds`."""
        return transform(
            vector, lambda x: floor(x.cast("double") * self.steps) + self.shift
        )


class Mean(NamedTuple):
    """The exact mean of ``n`` grid points, stored as the nearest grid point and ``n`` times the residual."""

    n: int
    nearest: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, n: int, sums: np.ndarray) -> "Mean":
        """Compute the mean of ``n`` points from their per-dimension sums."""
        nearest = (sums + n // 2) // n
        return cls(n, nearest, sums - n * nearest)

    def centre(self, points: np.ndarray, headroom: int) -> np.ndarray:
        """Subtract the rounded mean, using a dtype wide enough for ``headroom`` times the square of any result."""
        abs_bound = 1 + max(
            int(points.max()) - self.nearest.min(),
            self.nearest.max() - int(points.min()),
        )
        dtype = np.int64 if abs_bound**2 * headroom < 1 << 63 else object
        return points.astype(dtype) - self.nearest.astype(dtype)


@dataclass(frozen=True)
class PrincipalComponents:
    """The principal ``components`` for one vector length, as columns, with their ``variances`` in descending order."""

    mean: Mean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whiten(self, points: np.ndarray) -> pa.StructArray:
        """Compute the output columns of :func:`whiten` for a batch of grid points."""
        n, (n_rows, dimensions) = self.mean.n, points.shape
        centred = self.mean.centre(points, n * n * dimensions)
        scaled = n * centred - self.mean.rest.astype(centred.dtype)
        deviations = [
            total if total < 10**_WHOLE.precision else None
            for total in (scaled**2).sum(axis=1).tolist()
        ]
        columns = {
            "dimensions": np.full(n_rows, dimensions, np.int32),
            "n": np.full(n_rows, n),
            "deviation": pa.array(deviations, _WHOLE),
            "whitened": matrix_to_lists(
                scaled.astype(float) / n @ self.components / np.sqrt(self.variances)
            ),
            "explained": matrix_to_lists(
                np.tile(self.variances / self.total_variance, (n_rows, 1))
            ),
        }
        return pa.record_batch(columns).to_struct_array()


class WhiteningModel(NamedTuple):
    """A quantization grid and the principal components for each vector length."""

    grid: QuantizationGrid
    spaces: dict[int, PrincipalComponents]


def fit_whitening(
    vectors: DataFrame,
    n_components: int,
    grid: QuantizationGrid = QuantizationGrid(),
    vector_col: str = "embedding",
) -> WhiteningModel:
    """Fit up to ``n_components`` principal components in two passes, using the population covariance (divisor n).

    Vectors that are null or empty, or contain a null, non-finite or out-of-range value, are ignored. Rows are not
    deduplicated, and each vector length is fitted separately. Zero-variance components are dropped, so n vectors
    yield fewer than n components. Tied eigenvalues get an arbitrary orthogonal basis of their eigenspace.
    """
    if n_components < 1 or grid.steps < 1:
        raise ValueError("components and the grid's steps must be positive")
    points = vectors.filter(grid.holds(vector_col)).select(
        grid.points(vector_col).alias("point")
    )
    totals = _aggregate_exact_sums(points, _count_and_sums)
    means = {length: Mean.of(total[0], total[1:]) for length, total in totals.items()}
    square_sums = _aggregate_exact_sums(
        points, lambda block: _sums_of_squares(block, means[block.shape[1]])
    )
    pca_by_length = {
        length: _decompose(mean, polarise(mean, square_sums[length]), n_components)
        for length, mean in means.items()
    }
    return WhiteningModel(grid, pca_by_length)


def whiten(
    vectors: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Apply the whitening model without a shuffle, adding or replacing the following columns.

    - ``whitened``: the centred grid point's projection on each component, divided by its standard deviation.
    - ``explained``: each component's explained variance ratio.
    - ``dimensions`` and ``n``: the vector's length, and the number of vectors of that length used in the fit.
    - ``deviation``: exactly n² times the squared distance from the mean, for outlier detection; null beyond 38 digits.

    Rows are dropped if their vector is invalid for fitting or has a length the model was not fitted on. Ids are
    ignored, duplicate rows are each whitened, and empty input returns no rows.
    """

    def whiten_batch(points: pa.Array) -> pa.Array:
        blocks = list(batch_by_length(points, BLOCK_ROWS))
        results = [
            model.spaces[length].whiten(lists_to_matrix(points.take(rows), np.int64))
            for length, rows in blocks
        ]
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate([rows for _, rows in blocks]))
        )

    whiten_udf = arrow_udf(whiten_batch, _WHITENED)
    result_struct = whiten_udf(model.grid.points(vector_col))
    valid_vectors = vectors.filter(
        model.grid.holds(vector_col) & size(vector_col).isin(list(model.spaces))
    )
    return valid_vectors.withColumns(
        {name: result_struct[name] for name in whiten_udf.returnType.names}
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if there is no data.

    The covariance is computed from the output of :func:`whiten` in two passes: one for means, one for centred products.
    """
    vectors = whitened.select("dimensions", "whitened").filter(size("whitened") > 0)
    averages = (
        vectors.select("dimensions", posexplode("whitened"))
        .groupBy("dimensions", "pos")
        .avg("col")
    )
    means = defaultdict(list)
    for dimensions, _, mean in sorted(averages.collect()):
        means[dimensions].append(mean)

    def compute_residuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, rows in group_indices_by_key(
                batch["dimensions"].to_numpy()
            ):
                centred = (
                    lists_to_matrix(batch["whitened"].take(rows)) - means[dimensions]
                )
                residual = (
                    centred.T @ centred - len(rows) * np.eye(centred.shape[1])
                ).ravel()
                columns = np.broadcast_arrays(
                    dimensions, np.arange(len(residual)), len(rows), residual
                )
                yield pa.record_batch(
                    [column.copy() for column in columns],
                    ["dimensions", "cell", "n", "excess"],
                )

    cells = vectors.mapInArrow(
        compute_residuals, "dimensions long, cell long, n long, excess double"
    ).groupBy("dimensions", "cell")
    return (
        cells.agg(F.abs(F.sum("excess") / F.sum("n")).alias("error"))
        .agg(F.max("error"))
        .first()[0]
        or 0.0
    )


def polarise(mean: Mean, square_sums: np.ndarray) -> np.ndarray:
    """Compute the covariance matrix from the sums of squares of each dimension, followed by those of each pairwise sum.

    Variances are scaled by n² to keep the arithmetic in integers until the final division.
    """
    n, dimensions = mean.n, len(mean.rest)
    i, j = np.triu_indices(dimensions, 1)
    variances = n * square_sums[:dimensions] - mean.rest**2
    pair_variances = n * square_sums[dimensions:] - (mean.rest[i] + mean.rest[j]) ** 2
    scaled_cov = np.diag(2 * variances)
    scaled_cov[i, j] = scaled_cov[j, i] = pair_variances - variances[i] - variances[j]
    return (scaled_cov / (2 * n * n)).astype(float)


def _count_and_sums(points: np.ndarray) -> np.ndarray:
    """Return the row count and per-dimension sums. High and low bits are summed separately to avoid overflow."""
    high, low = (
        half.sum(axis=0).astype(object) for half in np.divmod(points, 1 << DIGIT_BITS)
    )
    return np.array([len(points), *((high << DIGIT_BITS) + low)], object)


def _sums_of_squares(points: np.ndarray, mean: Mean) -> np.ndarray:
    columns = np.ascontiguousarray(mean.centre(points, 4 * len(points)).T)
    pair_sums = (columns[i] + columns[i + 1 :] for i in range(len(columns)))
    return np.concatenate(
        [(columns**2).sum(axis=1), *((sums**2).sum(axis=1) for sums in pair_sums)]
    ).astype(object)


def _aggregate_exact_sums(
    points: DataFrame, aggregate_block: Callable[[np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum the Python integers returned by ``aggregate_block`` across all blocks, grouped by vector length."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for length, rows in batch_by_length(batch["point"], BLOCK_ROWS):
                totals[length] += aggregate_block(
                    lists_to_matrix(batch["point"].take(rows), np.int64)
                )
        for length, total in totals.items():
            for shift in range(0, abs(total).max().bit_length() + 1, DIGIT_BITS):
                digit = np.sign(total) * ((abs(total) >> shift) % (1 << DIGIT_BITS))
                columns = np.broadcast_arrays(
                    length, np.arange(len(total)), shift, digit
                )
                yield pa.record_batch(
                    [column.astype(np.int64) for column in columns],
                    ["length", "cell", "shift", "digit"],
                )

    digit_sums = points.mapInArrow(
        compute_partial_sums, "length long, cell long, shift long, digit long"
    )
    digit_sums = digit_sums.groupBy("length", "cell", "shift").sum("digit").toArrow()
    lengths, cells, shifts, sums = (column.to_numpy() for column in digit_sums.columns)
    totals = {}
    for length, rows in group_indices_by_key(lengths):
        totals[length] = np.zeros(cells[rows].max() + 1, object)
        np.add.at(
            totals[length],
            cells[rows],
            sums[rows].astype(object) << shifts[rows].astype(object),
        )
    return totals


def _decompose(
    mean: Mean, covariance: np.ndarray, n_components: int
) -> PrincipalComponents:
    """Eigendecompose the covariance, flipping signs so that each component's largest-magnitude entry is positive."""
    variances, eigenvectors = np.linalg.eigh(covariance)
    top_idx = np.flatnonzero(variances > LEAST_VARIANCE * variances[-1])[::-1][
        :n_components
    ]
    signs = np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0)[top_idx], top_idx])
    return PrincipalComponents(
        mean,
        eigenvectors[:, top_idx] * signs,
        variances[top_idx],
        float(covariance.trace()),
    )
