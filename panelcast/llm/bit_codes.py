"""Binary quantization of rotated vectors, with guaranteed bounds on their inner products with a query.

The codes follow Gao and Long, "RaBitQ", SIGMOD 2024. A rotated vector ``y`` is decomposed into its projection onto its
unit sign vector ``c`` and a residual ``r``. The stored alignment, the cosine of ``y`` and ``c``, gives both norms::

    <y, q> = |y| * alignment * <c, q> + <r, q>

``<c, q>`` is estimated by popcounts against the bit planes of the quantized query. The Cauchy-Schwarz inequality bounds
both the quantization error and ``<r, q>``, so the bounds are deterministic rather than probabilistic.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

WORD_BITS = 64
QUERY_PLANES = 6
ROTATION_ROUNDS = 3
# Widen intervals by this fraction of the product of the norms to allow for floating-point error.
ROUNDING_TOLERANCE = 1e-6

_HADAMARD = functools.reduce(np.kron, [np.array([[1.0, 1.0], [1.0, -1.0]])] * 6) / 8


@dataclass(frozen=True)
class Rotation:
    """A random rotation in linear time and space: rounds of permutations, sign flips and block Hadamard transforms."""

    orders: np.ndarray
    signs: np.ndarray

    @classmethod
    def draw(cls, dim: int, seed: int) -> Rotation:
        """Sample a random rotation in ``dim`` dimensions. ``dim`` must be a multiple of ``WORD_BITS``."""
        rng = np.random.default_rng(seed)
        permutations = np.stack([rng.permutation(dim) for _ in range(ROTATION_ROUNDS)])
        return cls(permutations, rng.choice([-1.0, 1.0], permutations.shape))

    @property
    def width(self) -> int:
        """The number of dimensions."""
        return self.orders.shape[1]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        for permutation, signs in zip(self.orders, self.signs):
            vectors = (
                (vectors[:, permutation] * signs).reshape(-1, WORD_BITS) @ _HADAMARD
            ).reshape(vectors.shape)
        return vectors


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view("<u8")


@dataclass(frozen=True)
class BinaryCodes:
    """Each rotated vector's sign ``bits``, norm (``length``) and cosine with its sign vector (``alignment``)."""

    bits: np.ndarray
    length: np.ndarray
    alignment: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> BinaryCodes:
        """Encode rotated vectors. Zero vectors get an alignment of 1."""
        norms = np.linalg.norm(rotated, axis=1)
        projection = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        return cls(
            _pack_bits(rotated > 0),
            norms,
            np.divide(projection, norms, np.ones_like(projection), where=norms > 0),
        )


class QuantizedQueries:
    """Rotated query vectors, quantized to ``lowest + step * level`` with the levels stored as bit planes."""

    def __init__(self, rotated: np.ndarray) -> None:
        self._root_width = np.sqrt(rotated.shape[1])
        self._length = np.linalg.norm(rotated, axis=1, keepdims=True)
        self._lowest = rotated.min(axis=1, keepdims=True)
        self._step = np.ptp(rotated, axis=1, keepdims=True) / (2**QUERY_PLANES - 1)
        levels = np.rint(
            (rotated - self._lowest) / np.where(self._step > 0, self._step, 1)
        ).astype(np.uint8)
        quantized = self._lowest + self._step * levels
        self._total = quantized.sum(axis=1, keepdims=True)
        self._error = np.linalg.norm(rotated - quantized, axis=1, keepdims=True)
        self._planes = [
            _pack_bits(levels >> plane & 1) for plane in range(QUERY_PLANES)
        ]

    def intervals(self, codes: BinaryCodes) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner products, with one row per query and one column per code."""
        level_sums = np.zeros((len(self._length), len(codes.length)), dtype=np.int32)
        for plane, words in enumerate(self._planes):
            for query_words, code_words in zip(words.T, codes.bits.T):
                level_sums += (
                    np.bitwise_count(query_words[:, None] & code_words).astype(np.int32)
                    << plane
                )
        masked_sum = self._step * level_sums + self._lowest * np.bitwise_count(
            codes.bits
        ).sum(axis=1)
        query_projection = (2 * masked_sum - self._total) / self._root_width

        code_projection = codes.length * codes.alignment
        code_residual = codes.length * np.sqrt(np.maximum(1 - codes.alignment**2, 0))
        min_query_projection = np.maximum(np.abs(query_projection) - self._error, 0)
        max_query_residual = np.sqrt(
            np.maximum(self._length**2 - min_query_projection**2, 0)
        )
        estimate = code_projection * query_projection
        radius = (
            code_projection * self._error
            + code_residual * max_query_residual
            + ROUNDING_TOLERANCE * self._length * codes.length
        )
        return estimate - radius, estimate + radius
