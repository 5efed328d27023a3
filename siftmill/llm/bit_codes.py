"""Binary quantisation of randomly rotated vectors, to estimate inner products with an error bound.

See Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound".
Each vector's residual from the centroid is rotated, and only the sign bits are kept. Because the
rotation is random, a query's rescaled inner product with the signs is an unbiased estimate of its
inner product with the residual. The error is approximately normal with known standard deviation.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Quantiser:
    """RaBitQ quantiser. ``rotation`` has orthonormal rows: it zero-pads and rotates a vector."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> "Quantiser":
        """Create a quantiser with centroid ``centre`` and a seeded random rotation.

        Codes have one bit per dimension, at least ``min_bits``, rounded up to a multiple of 64.
        """
        num_bits = -(-max(len(centre), min_bits) // 64) * 64
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_bits, len(centre)))
        )
        return cls(centre, basis.T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each vector as packed sign bits and three correction terms.

        The terms are the scale factor for the signs, the residual's inner product with the
        centroid, and the estimate's standard deviation for a query at unit distance from it.
        """
        residuals = vectors - self.centre
        num_bits = self.rotation.shape[1]
        rotated = residuals @ self.rotation
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scales = np.divide(
            squared_norms,
            l1_norms,
            out=np.zeros_like(squared_norms),
            where=l1_norms > 0,
        )
        std_devs = np.sqrt(
            np.maximum(num_bits * scales**2 - squared_norms, 0) / (num_bits - 1)
        )
        corrections = np.column_stack([scales, residuals @ self.centre, std_devs])
        return np.packbits(rotated > 0, axis=1), corrections

    @staticmethod
    def signs(codes: np.ndarray) -> np.ndarray:
        """Unpack codes into a matrix of +1 and -1 that can be reused across queries."""
        return np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1

    def estimate(
        self, queries: np.ndarray, signs: np.ndarray, corrections: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product and its standard deviation per query-code pair."""
        scales, centroid_dots, std_devs = corrections.T
        residuals = queries - self.centre
        distances = np.linalg.norm(residuals, axis=1, keepdims=True)
        directions = np.divide(
            residuals, distances, out=np.zeros_like(residuals), where=distances > 0
        )
        estimates = (directions @ self.rotation).astype(np.float32) @ signs.T * scales
        estimates *= distances
        estimates += centroid_dots
        estimates += (queries @ self.centre)[:, None]
        return estimates, distances * std_devs
