"""Test the filter audit against a brute-force reference that applies every filter permutation to every document."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from revpulse.errors import ConfigurationError
from revpulse.llm import queries
from revpulse.llm.byte_transducer import Transducer, distinct_spans
from revpulse.llm.filter_audit import audit_filters, measure_texts
from revpulse.llm.statements import FILTER_INTERACTIONS
from tests.comparison import assert_same_rows, query, rows
from tests.llm.corpus import documents, prose, write_corpus

FRAGMENTS = [
    *" \t\n\v\f\r\x00\x1c\x85\xa0aA#|Éß霧😀",
    "eight by",
    "eightbyt",
    "eightbyte",
    "a" * 70,
]


def measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (
        len(words),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(text),
        len(re.findall("[#$%&*|]", text)),
    )


def audit_by_brute_force(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        n_words, n_distinct, n_uppercase, n_code_points, n_symbols = measures(text)
        is_duplicate = any(
            (other_text or "") == text and None not in (key, doc_id) and key < doc_id
            for key, other_text, *_ in docs
        )
        failure_flags = (
            n_words < 200,
            100 * n_distinct < 50 * n_words,
            100 * n_uppercase > 2 * n_code_points,
            n_symbols,
            is_duplicate,
        )
        return {filter_id for filter_id, fails in zip("ABCDE", failure_flags) if fails}

    good_ids, toxic_ids = (
        {row[0] for row in labels if row[col_index] == 1} - {None}
        for col_index in (1, 2)
    )
    report, shapley = [], Counter()
    for partition in {source or "" for *_, source in docs}:
        partition_docs = [
            (key, get_failed_filters(key, text or ""))
            for key, text, _, source in docs
            if (source or "") == partition
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = partition_docs
            for step, filter_id in enumerate(order, start=1):
                removed_ids = [key for key, failed in remaining if filter_id in failed]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                n_redundant = sum(
                    filter_id in failed for _, failed in partition_docs
                ) - len(removed_ids)
                n_unique = sum(failed == {filter_id} for _, failed in partition_docs)
                removed_per_label = [
                    sum(key in label_ids for key in removed_ids)
                    for label_ids in (good_ids, toxic_ids)
                ]
                report.append(
                    (
                        partition,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_unique,
                        *removed_per_label,
                    )
                )
                shapley[partition, filter_id] += len(removed_ids)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in report)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join), min_size=1)
)
@settings(deadline=None, max_examples=300)
def test_transducer_counts_match_regex_reference(texts):
    metrics = Transducer().measure(
        pa.array([b"skipped", *(text.encode() for text in texts)])[1:]
    )
    assert [tuple(row.values()) for row in metrics.to_pylist()] == list(
        map(measures, texts)
    )


def test_invalid_utf8_bytes_count_as_code_points():
    invalid_utf8 = [
        b"a\x80\x80",
        b"\xe2\x82",
        b"\xe2 \x82",
        b"\xff\xc3\xa9\xa9",
    ]  # Synthetic test data
    assert Transducer().measure(pa.array(invalid_utf8)).field(
        "n_code_points"
    ).to_pylist() == [3, 1, 3, 3]


def test_distinct_words_are_exact_even_if_all_hashes_collide():
    words = [
        b"a",
        b"a\0",
        b"b",
        b"a",
        b"long word one",
        b"long word two",
        b"long word one",
        b"a",
    ]
    ends = np.cumsum(list(map(len, words)))
    starts = ends - list(map(len, words))
    groups = np.array([0] * 7 + [1])
    distinct_indices = distinct_spans(
        np.frombuffer(b"".join(words), np.uint8),
        starts,
        ends,
        groups,
        mix=np.zeros_like,
    )
    assert sorted((groups[i], words[i]) for i in distinct_indices) == sorted(
        set(zip(groups, words))
    )


def test_measures_very_long_texts_and_words(spark):
    texts = [
        prose(0, 400_000),
        " ".join(["x" * 1_000_000 + suffix for suffix in "aba"]),
    ]
    assert rows(measure_texts(documents(spark, texts)).drop("text")) == [
        (i, *measures(texts[i])) for i in (0, 1)
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_audit_matches_brute_force_on_thresholds_duplicates_and_nulls(spark, tmp_path):
    def make_text(n_distinct: int, n_words: int) -> str:
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    boundary_texts = [
        make_text(199, 199),
        make_text(100, 200),
        make_text(99, 200),
        "A" + "é" * 49,
        "A" + "é" * 48,
    ]
    texts = [
        *boundary_texts,
        make_text(300, 300) + "|",
        make_text(9, 300).upper() + "#",
        None,
        "",
        *boundary_texts,
        "$ $ $ A",
    ]
    docs = [
        (doc_id, text, "xx", ["web", None, "", "books"][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    docs += [
        docs[1],
        docs[10],
        (None, texts[1], None, "web"),
        (None, None, None, None),
        (-5, texts[5], None, "late"),
    ]
    labels = [
        (0, 1, 0),
        (0, 0, 1),
        (0, 1, 1),
        (10, 1, None),
        (5, None, 1),
        (None, 1, 1),
        (777, 1, 1),
    ]
    report = queries.filter_interactions(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert rows(report) == audit_by_brute_force(docs, labels)


def test_filter_interactions_matches_reference_sql(spark, medium):
    assert_same_rows(
        queries.filter_interactions(spark, medium).toArrow(),
        query(medium, FILTER_INTERACTIONS),
    )


def test_supports_custom_filters_and_columns_despite_name_collisions(spark):
    docs = spark.createDataFrame(
        [(1, "a,b!", 7), (2, "a!", 7), (3, "a,b", 7)], "key long, body string, site int"
    )
    docs = docs.withColumns(
        dict.fromkeys(
            ["id", "text", "part", "digest", "n_words", "failed"], lit("mine")
        )
    )
    filters = {"s": "n_words < 2", "x": "n_symbols > 0"}
    transducer = Transducer(separators=",", symbols="!")
    report = audit_filters(docs, None, filters, "key", "body", "site", transducer)
    assert rows(
        report,
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "shapley",
    ) == [
        ("7", "sx", 1, 2, 1, 0, 1),
        ("7", "sx", 2, 1, 1, 1, 3),
        ("7", "xs", 1, 1, 2, 0, 3),
        ("7", "xs", 2, 1, 0, 1, 1),
    ]
    with pytest.raises(ConfigurationError):
        audit_filters(docs, filters={"short": "n_words < 2"})
