"""RaBitQ binary quantisation (Gao and Long, 2024): one bit per dimension, with error bounds.

Each unit vector is randomly rotated and reduced to its sign bits. The inner product of that code
with the rotated vector is stored as a correction factor. Dividing by the factor gives an unbiased
estimate of the inner product with any other vector, and the factor also bounds the error.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
# Estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-4


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded random rotation, padding the dimension up to a multiple of 64."""
    return (unit_vectors @ _random_rotation_matrix(unit_vectors.shape[1], seed)).astype(
        np.float32
    )


class Codes(NamedTuple):
    """The packed sign `bits` of rotated unit vectors, and their correction `factors`."""

    bits: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> "Codes":
        """Quantise rotated unit vectors."""
        factors = np.abs(rotated).sum(axis=1) / rotated.shape[1] ** 0.5
        return cls(np.packbits(rotated > 0, axis=1), factors)

    def estimates(self, rotated: np.ndarray) -> np.ndarray:
        """Return an unbiased inner product estimate for each code and each rotated unit vector."""
        signs = np.unpackbits(self.bits, axis=1).astype(np.float32) * 2 - 1
        return (signs / (self.factors[:, None] * signs.shape[1] ** 0.5)) @ rotated.T

    def margins(self, min_product: float, sigmas: float) -> np.ndarray:
        """Return each code's underestimation bound for inner products of at least `min_product`.

        The bound holds with probability greater than 1 - exp(-sigmas ** 2 / 2).
        """
        dimensions = 8 * self.bits.shape[1]
        error_scale = np.sqrt(np.maximum(1 - self.factors**2, 0)) / self.factors
        max_error = error_scale * (1 - min_product**2) ** 0.5
        return (
            max_error * min(1, sigmas / (dimensions - 1) ** 0.5) + _ROUNDING_TOLERANCE
        )


@lru_cache(maxsize=4)
def _random_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    padded_dims = -(-dimensions // _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(padded_dims, dimensions))
    )
    return (q * np.sign(np.diag(r))).T
