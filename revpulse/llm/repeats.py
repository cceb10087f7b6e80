"""Exact substring deduplication using longest-previous-factor arrays, keeping the first occurrence in the corpus.

A single suffix array would shuffle a hundred times the corpus size. Identical windows have identical anchors (see
:mod:`revpulse.llm.minimizers`), so the work can be partitioned into one small suffix array per anchor:

1. Identify the frequent anchors and count the rest. A span whose anchor occurs once has no duplicates and is not
   shuffled; this is true of most spans.
2. Shuffle the remaining spans by anchor. Identical spans are deduplicated map-side, keeping the earliest.
3. Sort the suffixes within each task. A window whose longest previous factor is shorter than the window length is a
   first occurrence, and is joined back to its document.
4. Remove the bytes of all other candidate windows from each document.

Hashes only determine partitioning. Equality is checked on the bytes themselves, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    struct,
)

from revpulse.errors import ConfigurationError
from revpulse.functions.basics import fill_null
from revpulse.llm.batches import map_batches, map_groups, iter_text_slices
from revpulse.llm.minimizers import (
    SECONDARY_WINDOWS,
    MIN_LENGTH,
    SPAN_WINDOWS,
    MinimizerSpans,
    split_minimizer_spans,
    secondary_anchors,
    hash_strings,
)
from revpulse.llm.ragged import as_lists, sizes_to_offsets, owners, concat_ranges
from revpulse.llm.suffix_arrays import longest_previous_factors
from revpulse.sources.scratch import materialize

REPEAT_BYTES = 100

# Skew threshold: an anchor with more spans is split across several suffix arrays. Its windows are keyed by a secondary
# anchor, which keeps adjacent windows together, and salted with their own hash, which bounds array size for any input.
SPANS_PER_ARRAY = 4096

# Maximum number of frequent anchors to broadcast, most frequent first, at 16 bytes each.
MAX_FREQUENT_ANCHORS = 2_000_000

_DOCUMENT_KEYS = ["rank", "variant"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_CONTENT_KEYS = ["array", "mask", "bytes"]

_ANCHOR_SCHEMA = "rank long, variant int, ordinal long, anchor long"
_SHUFFLE_SCHEMA = (
    "array long, bytes binary, mask long, rank long, variant int, start long"
)
_FIRST_OCCURRENCE_SCHEMA = "rank long, variant int, start long, firsts long"
_RESULT_SCHEMA = (
    "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)

_SLICE_BYTES = 1 << 20
_COMBINED_BYTES = 16 << 20
_SPANS_PER_BATCH = 1000

# Expected number of occurrences in the document sample for an anchor at the frequency threshold.
_SAMPLED_OCCURRENCES = 128


class _SpanBatch(NamedTuple):
    """A batch of documents (``rows``) and their minimizer spans (``stretches``).

    ``lots`` is the number of salt buckets for each span, or 0 if its anchor is not frequent.
    """

    rows: pa.RecordBatch
    stretches: MinimizerSpans
    lots: np.ndarray
    length: int


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = REPEAT_BYTES,
    stretches_per_array: int = SPANS_PER_ARRAY,
) -> DataFrame:
    """Remove duplicate substrings from the corpus, keeping the first occurrence of each.

    Returns each row's integer id, ``n_bytes``, the ``removed`` byte ranges as (start, end), and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also occurs earlier: in a
    document with a smaller id, or earlier in the same one. Substrings may overlap and never cross documents. ``kept``
    is binary because a range can end inside a multi-byte character.

    Texts are never truncated. A null text is treated as empty, and texts shorter than ``length`` are unchanged. Null
    ids sort last. Rows with the same id and text count as one document and each gets its result; different texts with
    the same id are ordered by hash. Empty input gives empty output, and other columns are ignored regardless of name.
    """
    if length < MIN_LENGTH:
        raise ConfigurationError(f"repeats must be at least {MIN_LENGTH} bytes long")
    ids = col(id_col).cast("long")
    data = fill_null(text_col, "").cast("binary")
    rank = coalesce(ids, lit(np.iinfo(np.int64).max))
    texts = docs.select(
        ids.alias("id"),
        rank.alias("rank"),
        F.hash(data).alias("variant"),
        data.alias("data"),
    )

    frequent_anchors = docs.sparkSession.sparkContext.broadcast(
        _frequent_anchors(texts, length, stretches_per_array)
    )

    def split_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[_SpanBatch]:
        return _iter_span_batches(batches, length, frequent_anchors.value)

    anchors = map_batches(
        texts,
        lambda batches: map(_candidate_anchors, split_spans(batches)),
        _ANCHOR_SCHEMA,
    )
    texts = texts.join(
        materialize(_repeated_anchor_masks(anchors), release_shuffles=True),
        _DOCUMENT_KEYS,
        "left",
    )
    segments = map_batches(
        texts,
        lambda batches: _deduplicate_within_buffer(
            map(_partition_segments, split_spans(batches))
        ),
        _SHUFFLE_SCHEMA,
    )
    earliest = (
        segments.repartition("array")
        .groupBy(_CONTENT_KEYS)
        .agg(F.min(struct(*_POSITION_KEYS)).alias("place"))
    )
    keep_first = partial(_keep_first_occurrences, length=length)
    first_occurrences = map_groups(
        earliest.select(*_CONTENT_KEYS, "place.*"),
        "array",
        keep_first,
        _FIRST_OCCURRENCE_SCHEMA,
        _SPANS_PER_BATCH,
    )
    annotated = texts.join(
        _collect_masks_per_document(first_occurrences, "start", "firsts"),
        _DOCUMENT_KEYS,
        "left",
    )
    return map_batches(
        annotated,
        lambda batches: map(_remove_duplicate_spans, split_spans(batches)),
        _RESULT_SCHEMA,
    ).withColumnRenamed("id", id_col)


def _iter_span_batches(
    batches: Iterator[pa.RecordBatch],
    length: int,
    frequent_anchors: pa.Table | None = None,
) -> Iterator[_SpanBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["data"], _SLICE_BYTES)
    ):
        spans = split_minimizer_spans(rows["data"], length)
        bucket_counts = np.zeros(len(spans.anchors), np.int64)
        if frequent_anchors:
            anchors = frequent_anchors["anchor"].to_numpy()
            anchor_idx = np.searchsorted(anchors, spans.anchors) % len(anchors)
            bucket_counts = frequent_anchors["lots"].to_numpy()[anchor_idx] * (
                anchors[anchor_idx] == spans.anchors
            )
        yield _SpanBatch(rows, spans, bucket_counts, length)


def _candidate_anchors(cut: _SpanBatch) -> pa.RecordBatch:
    """Return one row per span whose anchor is not already known to be frequent."""
    rows, spans, bucket_counts, _ = cut
    doc_keys = {name: rows[name].take(spans.texts) for name in _DOCUMENT_KEYS}
    return pa.record_batch(
        doc_keys | {"ordinal": spans.ordinals, "anchor": spans.anchors}
    ).filter(bucket_counts == 0)


def _frequent_anchors(
    texts: DataFrame, length: int, stretches_per_array: int
) -> pa.Table:
    """Return the frequent anchors in ascending order, each with its number of salt buckets (``lots``).

    Frequencies are estimated from a sample of the documents, which affects partitioning but never the result.
    """
    sample_interval = max(stretches_per_array // _SAMPLED_OCCURRENCES, 1)
    sampled = map_batches(
        texts.sample(1 / sample_interval, seed=0),
        lambda batches: map(_candidate_anchors, _iter_span_batches(batches, length)),
        _ANCHOR_SCHEMA,
    )
    loads = sampled.groupBy("anchor").agg(
        (count("*") * sample_interval / stretches_per_array).alias("load")
    )
    frequent_anchors = (
        loads.filter(col("load") > 1)
        .orderBy(desc("load"), "anchor")
        .limit(MAX_FREQUENT_ANCHORS)
    )
    bucket_count = ceil(col("load") * SECONDARY_WINDOWS / SPAN_WINDOWS)
    return (
        frequent_anchors.select("anchor", bucket_count.alias("lots"))
        .toArrow()
        .sort_by("anchor")
    )


def _repeated_anchor_masks(anchors: DataFrame) -> DataFrame:
    """Return per-document bitmasks of the ordinals of spans whose anchor occurs more than once."""
    counted = anchors.withColumn("n", count("*").over(Window.partitionBy("anchor")))
    blocks = counted.filter(col("n") > 1).groupBy(
        *_DOCUMENT_KEYS, expr("ordinal - ordinal % 64").alias("block")
    )
    masks = blocks.agg(
        expr("bit_or(shiftleft(1L, int(ordinal % 64)))").alias("recurring")
    )
    return _collect_masks_per_document(masks, "block", "recurring")


def _collect_masks_per_document(
    masks: DataFrame, base_col: str, mask_col: str
) -> DataFrame:
    entry = struct(col(base_col).alias("base"), col(mask_col).alias("mask"))
    return masks.groupBy(*_DOCUMENT_KEYS).agg(collect_list(entry).alias(mask_col))


def _partition_segments(cut: _SpanBatch) -> pa.RecordBatch:
    """Return one row per candidate span and target suffix array, with the bytes and bitmask of the assigned windows."""
    rows, spans, bucket_counts, length = cut
    span_idx, starts = _candidate_windows(cut)
    partition_keys = spans.anchors[span_idx]
    is_salted = bucket_counts[span_idx] > 0
    salts = (hash_strings(spans.data, starts[is_salted], length) >> 24) % bucket_counts[
        span_idx[is_salted]
    ]
    partition_keys[is_salted] = (
        secondary_anchors(spans, bucket_counts > 0, length) + salts
    )
    order = np.lexsort((partition_keys[is_salted], span_idx[is_salted]))
    starts[is_salted], partition_keys[is_salted] = (
        starts[is_salted][order],
        partition_keys[is_salted][order],
    )

    group_starts = np.flatnonzero(
        (np.diff(span_idx, prepend=-1) != 0) | (np.diff(partition_keys, prepend=0) != 0)
    )
    counts = np.diff(group_starts, append=len(starts))
    first = starts[group_starts]
    last = starts[group_starts + counts - 1]
    doc_idx = spans.texts[span_idx[group_starts]]
    data = spans.data.tobytes()
    columns = {
        "array": partition_keys[group_starts],
        "bytes": pa.array(
            [data[lo : hi + length] for lo, hi in zip(first.tolist(), last.tolist())],
            pa.binary(),
        ),
        "mask": np.bitwise_or.reduceat(
            1 << (starts - np.repeat(first, counts)), group_starts
        ),
    }
    positions = {name: rows[name].take(doc_idx) for name in _DOCUMENT_KEYS} | {
        "start": first - spans.offsets[doc_idx]
    }
    return pa.record_batch(columns | positions)


def _deduplicate_within_buffer(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within a bounded buffer, keeping the earliest. Aggregating in Spark would add a shuffle."""
    buffer: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if buffer and (
            batch is None
            or sum(buffered.nbytes for buffered in buffer) > _COMBINED_BYTES
        ):
            rows = _sort_by_corpus_order(pa.concat_batches(buffer))
            numbered = pa.table(rows).append_column(
                "row", pa.array(np.arange(len(rows)))
            )
            earliest = numbered.group_by(_CONTENT_KEYS, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield rows.take(earliest["row_min"].to_numpy())
            buffer = []
        buffer.append(batch)


def _sort_by_corpus_order(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.sort_by([(name, "ascending") for name in _POSITION_KEYS])


def _keep_first_occurrences(received: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Restrict each row's bitmask to first-occurrence windows, dropping rows that have none."""
    rows = _sort_by_corpus_order(received)
    segments = rows["bytes"].to_pylist()
    row_idx, window_idx = _set_bit_positions(rows["mask"])
    starts = (
        sizes_to_offsets([len(segment) for segment in segments])[row_idx] + window_idx
    )
    is_first = (
        longest_previous_factors(
            np.frombuffer(b"".join(segments), np.uint8), starts, length
        )
        < length
    )
    masks = np.bitwise_or.reduceat(
        is_first.astype(np.int64) << window_idx,
        np.searchsorted(row_idx, np.arange(len(rows))),
    )
    return (
        rows.select([*_DOCUMENT_KEYS, "start"])
        .append_column("firsts", pa.array(masks))
        .filter(masks != 0)
    )


def _remove_duplicate_spans(cut: _SpanBatch) -> pa.RecordBatch:
    rows, spans, _, length = cut
    offsets = spans.offsets
    is_duplicate = np.zeros(offsets[-1], bool)
    is_duplicate[_candidate_windows(cut)[1]] = True
    is_duplicate[_decode_mask_positions(rows["firsts"], offsets)] = False

    starts = np.flatnonzero(is_duplicate)
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    is_run_start = (np.diff(starts, prepend=0) > length) | (
        np.diff(doc_idx, prepend=-1) != 0
    )
    run_starts = starts[is_run_start]
    run_ends = starts[np.roll(is_run_start, -1)] + length
    doc_idx = doc_idx[is_run_start]
    removed = pa.StructArray.from_arrays(
        [run_starts - offsets[doc_idx], run_ends - offsets[doc_idx]], ["start", "end"]
    )
    run_counts = np.bincount(doc_idx, minlength=len(rows))

    # Rebuild each text from the gaps before, between and after its removed runs.
    data = spans.data.tobytes()
    bounds = np.sort(np.concatenate([offsets[:-1], run_starts, run_ends, offsets[1:]]))
    gaps = [data[lo:hi] for lo, hi in bounds.reshape(-1, 2).tolist()]
    gap_offsets = sizes_to_offsets(run_counts + 1)
    kept_bytes = pa.array(
        [b"".join(gaps[lo:hi]) for lo, hi in zip(gap_offsets, gap_offsets[1:])],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "id": rows["id"],
            "n_bytes": np.diff(offsets),
            "removed": as_lists(removed, run_counts),
            "kept": kept_bytes,
        }
    )


def _candidate_windows(cut: _SpanBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and start offset of every window that may have a duplicate."""
    rows, spans, bucket_counts, _ = cut
    is_candidate = (bucket_counts > 0) | spans.periodic
    is_candidate[
        _decode_mask_positions(
            rows["recurring"], np.searchsorted(spans.texts, np.arange(len(rows)))
        )
    ] = True
    return owners(spans.windows * is_candidate), concat_ranges(
        spans.starts, spans.windows * is_candidate
    )


def _decode_mask_positions(masks: pa.ListArray, row_offsets: np.ndarray) -> np.ndarray:
    """Decode each row's list of (base, mask) entries into positions, shifted by that row's offset."""
    entries = masks.flatten()
    bases = (
        np.repeat(row_offsets[: len(masks)], masks.value_lengths().fill_null(0))
        + entries.field("base").to_numpy()
    )
    entry_idx, bit_idx = _set_bit_positions(entries.field("mask"))
    return bases[entry_idx] + bit_idx


def _set_bit_positions(masks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    positions = np.flatnonzero(
        np.unpackbits(masks.to_numpy().view(np.uint8), bitorder="little").view(bool)
    )
    return positions >> 6, positions & 63
