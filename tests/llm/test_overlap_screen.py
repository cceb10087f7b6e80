"""Tests for the overlap prefilter, checked against exact word matching on every window-excerpt pair."""

import numpy as np
import pytest

from revpulse.llm.latent import NUM_TERM_BUCKETS, pad_rows
from revpulse.llm.overlap_screen import OverlapPrefilter

STRIDE = 16
MIN_WEIGHT = 0.6
MIN_WORDS = 20
SPAN = 30


def matches(text: list[int], window: int, excerpt: list[int]) -> bool:
    context = text[
        max(window * STRIDE - len(excerpt), 0) : (window + 2) * STRIDE + len(excerpt)
    ]

    def count_overlap(words: list[int]) -> int:
        return sum(map(set(words).__contains__, excerpt))

    spans = (context[start : start + SPAN] for start in range(len(context)))
    return count_overlap(context) / len(excerpt) > MIN_WEIGHT or any(
        count_overlap(span) >= MIN_WORDS for span in spans
    )


@pytest.mark.parametrize("vocabulary", [150, NUM_TERM_BUCKETS])
def test_prefilter_keeps_all_matches_and_rejects_most_non_matches(vocabulary):
    rng = np.random.default_rng(0)
    text = rng.integers(1, vocabulary, 700)
    sizes = np.arange(1, 65)
    excerpts = [rng.integers(1, vocabulary, size) for size in sizes]
    for excerpt, start in zip(
        excerpts,
        np.linspace(0, len(text) - MIN_WORDS, len(sizes), dtype=int),
        strict=True,
    ):
        excerpt[-MIN_WORDS:] = text[start:][: min(len(excerpt), MIN_WORDS)]
    terms = pad_rows(np.concatenate(excerpts), sizes, 64)[0]
    strides = pad_rows(text, np.array([700]), STRIDE)[0]
    prefilter = OverlapPrefilter(
        terms, (terms != 0) / sizes[:, None], STRIDE, MIN_WEIGHT, MIN_WORDS, SPAN
    )

    windows, excerpt_ids = np.divmod(
        np.arange((len(strides) - 1) * len(sizes)), len(sizes)
    )
    is_candidate = prefilter.passes(strides, windows, excerpt_ids)
    is_match = np.array(
        [
            matches(text.tolist(), i, excerpts[j].tolist())
            for i, j in zip(windows, excerpt_ids)
        ]
    )
    assert set(excerpt_ids[is_match]) == set(range(64))
    assert is_candidate[is_match].all()
    assert is_candidate[~is_match].mean() < (0.4 if vocabulary == 150 else 0.05)
    assert prefilter.passes(strides, windows[:0], excerpt_ids[:0]).tolist() == []
