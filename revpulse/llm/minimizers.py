"""Content-defined chunking that places identical byte strings in spans with the same anchor.

A window is a substring of ``length`` bytes within one text. Its anchor is the minimum hash of its substrings of a
fixed, shorter length (a minimizer), so it depends only on the window's content. A span is a run of consecutive
windows with the same anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from revpulse.llm.ragged import sizes_to_offsets, owners, concat_ranges

# Maximum windows per span, so that any subset of them fits in a 64-bit mask.
SPAN_WINDOWS = 64
SECONDARY_WINDOWS = 16
MIN_LENGTH = 8

_BLOCK_BYTES = 1 << 15


@dataclass(frozen=True)
class MinimizerSpans:
    """The ordered spans of a batch of texts. All arrays except ``data`` and ``offsets`` have one entry per span.

    ``data`` holds the concatenated bytes, with text ``i`` starting at ``offsets[i]``, and ``starts`` indexes into it.
    ``ordinals`` gives each span's index within its text. Only a ``periodic`` span can contain duplicate windows.
    """

    data: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray
    ordinals: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def split_minimizer_spans(texts: pa.Array, length: int) -> MinimizerSpans:
    """Split each text in a binary array into spans, independently of the adjacent texts."""
    values = texts.to_pylist()
    data = np.frombuffer(b"".join([*values, bytes(length)]), np.uint8)
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    offsets = sizes_to_offsets(sizes)
    anchors, anchored_at_start = _window_anchors(data, length, SPAN_WINDOWS)

    same_anchor = anchors[1:] == anchors[:-1]
    window_ends = offsets[:-1] + np.maximum(sizes - length + 1, 0)
    is_boundary = np.append(True, ~same_anchor)
    is_boundary[offsets] = is_boundary[window_ends] = True
    bounds = np.flatnonzero(is_boundary)
    text_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
    spans_per_run = -(-np.diff(bounds) // SPAN_WINDOWS) * (
        bounds[:-1] < window_ends[text_ids]
    )
    run_ids = owners(spans_per_run)
    starts = bounds[run_ids] + concat_ranges(0, spans_per_run) * SPAN_WINDOWS
    window_counts = np.minimum(bounds[run_ids + 1] - starts, SPAN_WINDOWS)

    # Identical windows have their anchor at the same offset, so somewhere between them one occurrence of the anchor
    # must slide out of the window while another remains.
    anchor_repeats = np.flatnonzero(anchored_at_start[:-1] & same_anchor)
    periodic = np.searchsorted(anchor_repeats, starts) < np.searchsorted(
        anchor_repeats, starts + window_counts - 1
    )
    ordinals = concat_ranges(0, np.bincount(text_ids[run_ids]))
    return MinimizerSpans(
        data,
        offsets,
        text_ids[run_ids],
        ordinals,
        starts,
        window_counts,
        anchors[starts],
        periodic,
    )


def secondary_anchors(
    spans: MinimizerSpans, selected: np.ndarray, length: int
) -> np.ndarray:
    """Return a secondary anchor for each window in the selected spans, using longer substrings for more context."""
    counts = spans.windows[selected]
    data = np.pad(
        spans.data[concat_ranges(spans.starts[selected], counts + length - 1)],
        (0, length),
    )
    return _window_anchors(data, length, SECONDARY_WINDOWS)[0][
        concat_ranges(sizes_to_offsets(counts + length - 1)[:-1], counts)
    ]


def hash_strings(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each start offset, reading eight bytes at a time."""
    words = np.ndarray(len(data) - 7, "<i8", data, strides=1)
    hashes = np.zeros(1, np.int64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = (hashes ^ (hashes >> 32) ^ words[offset:][starts]) * 0x2545F4914F6CDD1D
    return hashes


def _window_anchors(
    data: np.ndarray, length: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum over up to ``num_hashes`` hashes, and whether its first hash is that minimum."""
    num_hashes = min(num_hashes, length - max(MIN_LENGTH, length // 3) + 1)
    anchors = np.empty(len(data) - length + 1, np.int64)
    anchored_at_start = np.empty(len(anchors), bool)
    for start in range(0, len(anchors), _BLOCK_BYTES):
        stop = min(start + _BLOCK_BYTES, len(anchors))
        min_hashes = hashes = hash_strings(
            data, slice(start, stop + num_hashes - 1), length - num_hashes + 1
        )
        covered = 1
        while step := min(covered, num_hashes - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[start:stop], anchored_at_start[start:stop] = (
            min_hashes,
            min_hashes == hashes[: len(min_hashes)],
        )
    return anchors, anchored_at_start
