"""Suffix arrays and longest common prefix (LCP) arrays of integer sequences, in linear memory."""

import numpy as np

from clickloom.llm import arrays


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    Suffixes with a common prefix form an interval of the suffix array. A suffix's innermost
    interval is the one it shares with whichever of its two neighbours has the longer LCP.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    lengths = np.empty(len(suffix_array), np.int64)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Prefix doubling: each pass sorts by twice as many symbols, but only the suffixes still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    active_indices = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(active_indices):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[active_indices] = suffix_array[active_indices][
            sort_order
        ]
        group_offsets = arrays.find_run_offsets(keys[sort_order])
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = np.repeat(active_indices[group_offsets[:-1]] + 1, group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        active_indices = active_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor. Symbols must be non-negative.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous text
    position. The remaining (irreducible) values sum to at most 2 n log n
    (Kärkkäinen, Manzini and Puglisi, 2009), so they are computed by direct comparison.
    """
    size = len(symbols)
    padded = np.r_[symbols, -1]
    irreducible = padded[suffix_array[1:] - 1] != padded[suffix_array[:-1] - 1]
    starts, prev_starts = suffix_array[1:][irreducible], suffix_array[:-1][irreducible]
    match_ends = np.arange(size)
    matched, stride = 0, 1
    while len(starts):
        offsets = np.arange(matched, matched + stride)
        current, previous = (
            padded.take(pos[:, None] + offsets, mode="clip")
            for pos in (starts, prev_starts)
        )
        equal = current == previous
        all_equal = equal.all(axis=1)
        match_ends[starts] += np.where(all_equal, stride, equal.argmin(axis=1))
        starts, prev_starts, matched = (
            starts[all_equal],
            prev_starts[all_equal],
            matched + stride,
        )
        stride = min(matched, size // max(len(starts), 1))
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array
