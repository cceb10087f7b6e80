"""Longest previous factor (LPF) arrays over selected suffixes of a byte string (Crochemore and Ilie, 2008)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest match length with a suffix earlier in ``starts``, capped at ``max_length`` bytes.

    In the suffix array, the best earlier match is the nearest entry with a smaller position on either side.
    Every suffix must have at least ``max_length`` bytes.
    """
    prefixes = sliding_window_view(data, max_length)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{max_length}").ravel(), kind="stable")
    prefixes = prefixes[suffix_array]
    mismatches = np.ones((len(prefixes) + 1, max_length + 1), bool)
    np.not_equal(prefixes[:-1], prefixes[1:], out=mismatches[1:-1, :-1])
    lcp = mismatches.argmax(axis=1)
    left_lcp = _match_with_previous_smaller(suffix_array, lcp[:-1])
    right_lcp = _match_with_previous_smaller(suffix_array[::-1], lcp[:0:-1])[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(left_lcp, right_lcp)
    return factors


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's common prefix length with the nearest preceding entry at a smaller position, or 0 if none.

    ``lcp`` holds each entry's longest common prefix (LCP) length with its predecessor. Pointer jumping skips entries
    that other pointers have already traversed while tracking the minimum LCP; a pointer stops once that reaches 0.
    """
    pointers = np.arange(-1, len(positions) - 1)
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        pointers[active], min_lcp[active] = pointers[skipped], np.minimum(
            min_lcp[active], min_lcp[skipped]
        )
        active = active[min_lcp[active] > 0]
    return min_lcp
