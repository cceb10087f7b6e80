"""Compute upper bounds on word overlap between an excerpt and a window's context, with one lookup per word.

An exact word-by-word comparison takes thousands of steps, and with a large benchmark most windows resemble some
excerpt by chance. This prefilter hashes terms into buckets and builds a lookup table per window, mapping each bucket
to the nearby strides that contain it. Hash collisions can only increase the bounds, so there are no false negatives.
"""

import math

import numpy as np

_BUCKETS = 2048
_PAIRS_PER_BATCH = 1024


class OverlapPrefilter:
    """A prefilter for excerpts of up to seven strides, given as padded rows of ``terms`` and their ``weights``.

    A window is two strides of ``stride`` words, and its context extends by the excerpt's length on each side. A pair
    passes if the context could contain ``min_weight`` of the excerpt, or ``min_words`` of it within ``span`` words.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        stride: int,
        min_weight: float,
        min_words: int,
        span: int,
    ) -> None:
        self._buckets = _terms_to_buckets(terms)
        self._weights = weights
        self._min_weight = min_weight
        self._min_words = min_words
        self._farthest = math.ceil(terms.shape[1] / stride)
        self._strides = 2 * self._farthest + 2
        context_strides = -(-np.count_nonzero(terms, axis=1) // stride)
        self._in_reach = (
            ((1 << 2 * context_strides + 2) - 1) << self._farthest - context_strides
        ).astype(np.uint16)
        span_strides = min(math.ceil((span - 1) / stride) + 1, self._strides)
        self._spans = [
            ((1 << span_strides) - 1) << start
            for start in range(self._strides - span_strides + 1)
        ]

    def passes(
        self, strides: np.ndarray, windows: np.ndarray, excerpts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the (window, excerpt) pairs that pass the prefilter.

        ``strides`` has one padded row of terms per stride. Each window is given by the index of its first stride.
        """
        passed = np.empty(len(windows), bool)
        for start in range(0, len(windows), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            stride_masks = self._places(strides, windows[batch], excerpts[batch])
            batch_passed = ((stride_masks != 0) * self._weights[excerpts[batch]]).sum(
                axis=1
            ) >= self._min_weight
            candidates = np.flatnonzero(
                ~batch_passed
                & (np.count_nonzero(stride_masks, axis=1) >= self._min_words)
            )
            span_hits = [
                np.count_nonzero(stride_masks[candidates] & span_mask, axis=1)
                for span_mask in self._spans
            ]
            batch_passed[candidates] = np.max(span_hits, axis=0) >= self._min_words
            passed[batch] = batch_passed
        return passed

    def _places(
        self, strides: np.ndarray, windows: np.ndarray, excerpts: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask per pair and excerpt word, marking the context strides that may contain the word."""
        window_ids, inverse = np.unique(windows, return_inverse=True)
        tables = np.zeros(len(window_ids) * _BUCKETS, np.uint16)
        offsets = np.arange(len(window_ids))[:, None] * _BUCKETS
        for bit in range(self._strides):
            tables[
                offsets
                + _terms_to_buckets(
                    strides.take(window_ids + bit - self._farthest, 0, mode="clip")
                )
            ] |= (1 << bit)
        tables[offsets] = 0
        return (
            tables.take(offsets[inverse] + self._buckets[excerpts])
            & self._in_reach[excerpts, None]
        )


def _terms_to_buckets(terms: np.ndarray) -> np.ndarray:
    """Map terms to hash buckets, reserving bucket 0 for padding."""
    return np.maximum(terms & _BUCKETS - 1, terms != 0).astype(np.uint16)
