"""Tests for repeated passage removal, using a brute-force sliding window as the reference."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revpulse.llm import queries, repeats
from revpulse.llm.minimizers import split_minimizer_spans
from revpulse.llm.repeats import remove_repeats
from revpulse.llm.suffix_arrays import longest_previous_factors
from tests.llm.corpus import column, documents, prose, read_rows


def find_repeats_by_brute_force(
    texts: list[str | None], length: int = 100
) -> list[tuple[list[tuple[int, int]], bytes]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        retained = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", removed_mask)
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removed_mask)], retained)
        )
    return results


def assert_matches_brute_force(spark, texts, length=100, **options):
    result_df = remove_repeats(
        documents(spark, texts).repartition(3), length=length, **options
    )
    rows = result_df.toArrow().sort_by("doc_id").to_pylist()
    actual = [
        ([(span["start"], span["end"]) for span in row["removed"]], row["kept"])
        for row in rows
    ]
    assert actual == find_repeats_by_brute_force(texts, length)


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=80), st.integers(1, 6)
)
@settings(deadline=None)
def test_longest_previous_factors_match_brute_force(data, depth):
    starts = range(len(data) - depth + 1)
    expected = [
        max(
            (
                n
                for prev in range(pos)
                for n in range(depth + 1)
                if data[prev:][:n] == data[pos:][:n]
            ),
            default=0,
        )
        for pos in starts
    ]
    assert (
        longest_previous_factors(
            np.array(data, np.uint8), np.array(starts), depth
        ).tolist()
        == expected
    )


def test_repeated_passages_match_brute_force_on_corpus(spark, small):
    texts = [document["text"] for document in read_rows(small, "documents")]
    rows = (
        queries.repeated_passages(spark, small).toArrow().sort_by("doc_id").to_pylist()
    )
    for text, row, (spans, retained) in zip(
        texts, rows, find_repeats_by_brute_force(texts), strict=True
    ):
        size = len(text.encode())
        assert list(row.values())[1:] == [
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        ]


def test_handles_length_threshold_periodic_texts_and_document_boundaries(spark):
    passage = prose(0, 60)
    other_passage = prose(1, 60)
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"({passage[:100]})",
        passage[:100] + passage[200:300],
    ]
    texts += [other_passage[:60], other_passage[60:], other_passage]
    periodic = [
        "a" * 100,
        "b" * 101,
        "é😀" * 20,
        "xyz" * 5000,
        "\0" * 150,
        prose(2, 7) * 3,
    ]
    assert_matches_brute_force(
        spark, [*texts, *periodic, "", None, prose(3, 60_000) + passage]
    )


@pytest.mark.parametrize("length", [8, 30])
def test_matches_brute_force_on_random_texts_from_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(["a", "ab", "aab" * 4], k=rng.randrange(60)))
        for _ in range(80)
    ]
    assert_matches_brute_force(spark, texts, length, stretches_per_array=3)


def test_line_in_every_document_is_partitioned_across_suffix_arrays(
    spark, without_broadcasts
):
    line, passage = prose(0, 20)[:95], prose(1, 40)
    texts = [
        f"{prose(seed, 15)}{line}{prose(1000 + seed, 15)} {passage * (seed % 2)}"
        for seed in range(2, 300)
    ]
    assert_matches_brute_force(spark, texts, stretches_per_array=10)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = prose(0, 50)
    retained = column(
        remove_repeats(documents(spark, [text] * 4, ids=[None, 9, -5, -5])), "kept"
    )
    assert retained == [text.encode(), text.encode(), b"", b""]


def test_line_in_every_document_does_not_skew_suffix_array_sizes():
    line = prose(0, 20)[:95]
    data = pa.array(
        [
            f"{prose(seed, 15)}{line}{prose(-seed - 5000, 15)}".encode()
            for seed in range(1, 2001)
        ]
    )
    null_masks = pa.nulls(
        len(data), pa.list_(pa.struct({"base": pa.int64(), "mask": pa.int64()}))
    )
    batch = pa.record_batch(
        {
            "rank": range(len(data)),
            "variant": [0] * len(data),
            "data": data,
            "recurring": null_masks,
        }
    )
    anchors, counts = np.unique(
        split_minimizer_spans(data, 100).anchors, return_counts=True
    )
    frequent_anchors = pa.table({"anchor": anchors, "lots": counts // 20 + 1}).filter(
        counts > 5
    )
    (deduplicated,) = repeats._deduplicate_within_buffer(
        map(
            repeats._partition_segments,
            repeats._iter_span_batches([batch], 100, frequent_anchors),
        )
    )
    assert counts.max() >= 2000
    assert np.unique(deduplicated["array"], return_counts=True)[1].max() < 300
