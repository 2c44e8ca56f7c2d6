"""One-bit vector quantization with a random rotation (Gao and Long, 2024).

A vector is centred, randomly rotated and quantized to its sign bits. With three correction scalars, the packed bits
give an unbiased estimate of any inner product and a bound on its error.
"""

import math
from dataclasses import dataclass

import numpy as np

# Low-dimensional vectors are projected up to this many dimensions, because more bits reduce the error.
MIN_CODE_BITS = 512


@dataclass(frozen=True)
class Quantizer:
    """A one-bit quantizer with a shared or per-vector ``centre`` and a row-orthonormal ``rotation`` into code space."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int = 0) -> "Quantizer":
        """Create a quantizer with a uniformly random rotation, determined by the seed and the dimensionality."""
        n_bits = max(MIN_CODE_BITS, 64 * math.ceil(len(centre) / 64))
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, len(centre)))
        )
        return cls(centre, (q * np.sign(r.diagonal())).T)

    def moved_to(self, centre: np.ndarray) -> "Quantizer":
        """Return a quantizer with the same rotation and a new centre."""
        return Quantizer(centre, self.rotation)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's sign bits packed into 64-bit words, and its corrections: scale, shift, standard error."""
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        n_bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scales = squared_norms / np.where(l1_norms > 0, l1_norms, 1)
        errors = np.sqrt(
            np.maximum(n_bits * scales**2 - squared_norms, 0) / (n_bits - 1)
        )
        codes = np.ascontiguousarray(np.packbits(rotated > 0, axis=1)).view(np.int64)
        return codes, np.column_stack(
            [scales, (residuals * self.centre).sum(axis=1), errors]
        )

    def estimate(
        self, queries: np.ndarray, codes: np.ndarray, corrections: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product of each query with each encoded vector, and its standard error.

        Rotating the signs back is equivalent to rotating the queries, and gives a lower-dimensional product.
        """
        scales, shifts, errors = corrections.T
        signs = 2.0 * np.unpackbits(codes.view(np.uint8), axis=1) - 1
        residuals = queries - self.centre
        estimates = (
            residuals @ (self.rotation @ signs.T * scales)
            + shifts
            + (queries @ self.centre)[:, None]
        )
        return estimates, np.outer(np.linalg.norm(residuals, axis=1), errors)

    def bounds(
        self,
        queries: np.ndarray,
        codes: np.ndarray,
        corrections: np.ndarray,
        confidence: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner products at ``confidence`` standard errors.

        The bounds are guaranteed once ``confidence`` reaches the square root of the number of bits.
        """
        estimates, errors = self.estimate(queries, codes, corrections)
        errors *= min(confidence, math.sqrt(self.rotation.shape[1]))
        return estimates - errors, estimates + errors
