"""Hash functions for words and word sequences. All arithmetic is unsigned, modulo 2**64."""

import numpy as np

from clickloom.llm import arrays

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each non-empty byte span in 8-byte blocks.

    Each block is salted with its distance from the span's end, so order and length affect the hash.
    """
    blocks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    block_counts = (ends - starts + 7) >> 3
    bounds = arrays.lengths_to_offsets(block_counts)
    positions = 8 * np.arange(bounds[-1]) + np.repeat(
        starts - 8 * bounds[:-1], block_counts
    )
    remaining = (np.repeat(ends, block_counts) - positions).view(np.uint64)
    trimmed_blocks = blocks[positions] << 64 - 8 * np.minimum(remaining, 8)
    salt = pow(_BASE, seed + 2, 2**64)
    prefix_sums = np.zeros(bounds[-1] + 1, np.uint64)
    np.cumsum(mix64(trimmed_blocks ^ remaining * salt), out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


class RollingHash:
    """Polynomial rolling hash over word hashes, with constant-time hashing of any span."""

    def __init__(self, word_hashes: np.ndarray):
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(word_hashes * _powers(_BASE, size), out=self._sums[1:])
        self._unshift = _powers(_BASE_INVERSE, size + 1)

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the window of `length` words at each start position."""
        return mix64(self.term(starts, starts + length, starts))

    def term(
        self, starts: np.ndarray, ends: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Return each span's contribution to the polynomial of a sequence starting at `origins`."""
        return (self._sums[ends] - self._sums[starts]) * self._unshift[origins]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
