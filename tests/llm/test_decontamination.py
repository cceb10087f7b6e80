"""Test benchmark decontamination on injected leaks, and its components against dense or brute-force references."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from revpulse.llm import queries
from revpulse.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    lcs_length,
)
from revpulse.llm.latent import fit_latent_space, split_passages, normalize_rows
from revpulse.llm.words import Characters
from tests.llm.corpus import (
    VOCABULARY,
    column,
    documents,
    prose,
    read_rows,
    write_corpus,
)


def make_benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def get_leaked_item_ids(df) -> list[list[int]]:
    return [[leak["item_id"] for leak in leaks] for leaks in column(df, "leaks")]


def paraphrase(text: str, seed: int) -> str:
    """Replace every sixth word and insert a random word after every ninth."""
    rng, words = random.Random(seed), text.split()
    words[3::6] = rng.choices(VOCABULARY, k=len(words[3::6]))
    return " ".join(
        f"{word} {rng.choice(VOCABULARY)}" if i % 9 == 8 else word
        for i, word in enumerate(words)
    )


@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[i], prev_row[i + 1])
            )
    assert lcs_length(left, right) == row[-1]


def test_distributed_svd_matches_dense_singular_vectors(spark):
    rng = random.Random(0)
    topics = [
        VOCABULARY[topic * 9 :][:9] for topic in range(4) for _ in range(topic + 5)
    ]
    texts = [" ".join(rng.choices(words, k=64)) for words in topics]
    docs = documents(spark, texts).repartition(3)
    space = fit_latent_space(docs, docs.limit(0), rank=4, power_iterations=2)
    terms = np.flatnonzero(space.rows)
    counts = (
        split_passages(Characters(pa.array(texts)).words())[0][:, :, None] == terms
    ).sum(axis=1)
    expected = np.linalg.svd(normalize_rows(counts * space.idf[terms]))[2][:4]
    actual = space.vectors[space.rows[terms]] / space.idf[terms, None]
    assert np.abs(expected @ actual) == pytest.approx(np.eye(4), abs=0.01)


def test_flags_exactly_the_documents_quoting_benchmark_items(spark, medium):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize_text(item["text"]) for item in read_rows(medium, "benchmark")]
    texts = [
        normalize_text(document["text"]) for document in read_rows(medium, "documents")
    ]
    expected_counts = [sum(item in text for item in items) for text in texts]
    assert sum(expected_counts) > 10
    assert (
        column(queries.benchmark_contamination(spark, medium), "n_items")
        == expected_counts
    )


def test_recall_across_blocks_when_items_far_exceed_dimensions(spark):
    items = [prose(seed, 12 + seed % 50) for seed in range(1000)]
    leaks = [
        item.upper() if i % 2 else paraphrase(item, i)
        for i, item in enumerate(items[:200])
    ]
    texts = [
        f"{prose(5000 + i, 1 + i)} {leak} {prose(6000 + i, 100)}"
        for i, leak in enumerate(leaks + [""] * 200)
    ]
    leaked_ids = get_leaked_item_ids(
        find_leaks(
            documents(spark, texts),
            make_benchmark(spark, items),
            excerpts_per_block=500,
        )
    )
    assert leaked_ids[1:200:2] == [[i] for i in range(1, 200, 2)]
    assert np.mean([leaked_ids[i] == [i] for i in range(0, 200, 2)]) >= 0.95
    assert not any(leaked_ids[200:])


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_joins_leaks_from_all_blocks_to_duplicates_and_preserves_columns(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    items = [prose(seed, 30) for seed in range(9)]
    texts = [" ".join(items), " ".join(items), items[4], prose(99, 300), "", None]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["digest", "leaks", "more", "row", "_salt"], lit(7))
    )
    result_df = find_leaks(docs, make_benchmark(spark, items), excerpts_per_block=3)
    assert get_leaked_item_ids(result_df) == [
        list(range(9)),
        list(range(9)),
        [4],
        [],
        [],
        [],
    ]
    assert result_df.columns == docs.columns
    assert sorted(result_df.drop("leaks").collect()) == sorted(
        docs.drop("leaks").collect()
    )


def test_detects_short_items_from_large_benchmark_at_any_offset(spark):
    rng = random.Random(0)

    def make_filler(n_words: int) -> str:
        return " ".join(rng.choices(VOCABULARY[:100], k=n_words))

    # The items and their paraphrases are synthetic test data.
    items = [
        " ".join(rng.choices(VOCABULARY[100:], k=6 + i % 15)) for i in range(10_000)
    ]
    leaks = items[:240] + [paraphrase(item, i) for i, item in enumerate(items[240:480])]
    texts = [
        f"{make_filler(i % 47)} {leak} {make_filler(i % 4 * 20)}"
        for i, leak in enumerate(leaks)
    ]
    leaked_ids = get_leaked_item_ids(
        find_leaks(documents(spark, texts), make_benchmark(spark, items))
    )
    assert leaked_ids == [[i] for i in range(480)]


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    # The question and its paraphrases are synthetic test data.
    question = "Which river flows through the old harbour town of Velmora before it reaches the northern sea?"
    paraphrased = "Someone asked which river passes the old harbour town Velmora on its way to the northern coast:"
    benchmark = spark.createDataFrame(
        [(7, question, "The Tarn")], "item_id long, text string, answer string"
    )
    docs = documents(
        spark,
        [
            f"{paraphrased} the Tarn.",
            f"{paraphrased} nobody knew.",
            "We swam in the Tarn.",
            prose(0, 300),
        ],
    )
    leaks_per_doc = column(find_leaks(docs, benchmark, answer_col="answer"), "leaks")
    assert [
        [(leak["item_id"], leak["answered"]) for leak in leaks]
        for leaks in leaks_per_doc
    ] == [[(7, True)], [], [], []]


def test_handles_long_texts_partial_leaks_and_edge_case_items(spark):
    long_item, item = prose(1, 400), prose(2, 30)
    shuffled = " ".join(random.Random(0).sample(item.split(), 30))
    texts = [
        prose(3, 200_000) + " " + item,
        " ".join(long_item.split()[100:230]),
        shuffled,
        "bababa",
        "",
        None,
    ]
    repeated_word = max(long_item.split(), key=str.lower) + " "
    texts.append(f"{repeated_word * 105}{prose(4, 15)} {repeated_word * 100}")
    items = [long_item, item, item, item, "bababa", "", None, prose(4, 15)]
    benchmark = make_benchmark(spark, items, [0, 1, 1, None, 3, 4, 5, 6])
    assert get_leaked_item_ids(find_leaks(documents(spark, texts), benchmark)) == [
        [None, 1],
        [0],
        [],
        [],
        [],
        [],
        [6],
    ]


def test_flags_long_quotes_but_not_scattered_common_words(spark):
    items = [prose(seed, 50 + seed % 15) for seed in range(300)]
    quotes = [
        (i, " ".join(items[i].split()[start : start + 20]))
        for i in range(10)
        for start in range(31 + i)
    ]
    texts = [
        f"{prose(1000 + i, 1 + i % 40)} {quote} {prose(2000 + i, 30)}"
        for i, (_, quote) in enumerate(quotes)
    ]
    clean_texts = [prose(5000 + i, 300) for i in range(300)]
    leaked_ids = get_leaked_item_ids(
        find_leaks(documents(spark, texts + clean_texts), make_benchmark(spark, items))
    )
    assert leaked_ids == [[item_id] for item_id, _ in quotes] + [[]] * len(clean_texts)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [prose(0, 50), None]), make_benchmark(spark, [])
        ).count()
        == 2
    )


def test_short_items_require_exact_match_unlikely_by_chance(spark):
    # The questions are synthetic test data.
    common_phrase = " ".join(VOCABULARY[:3])
    items = [
        (0, "Who wrote Zarathustra Quixote Velmora?", None),
        (1, "Xylo Quorn", None),
        (2, common_phrase, None),
    ]
    benchmark = spark.createDataFrame(
        [*items, (3, "Why?", "Nine owls")], "item_id long, text string, answer string"
    )
    snippets = [
        items[0][1],
        "Who read Zarathustra Quixote Velmora?",
        "xylo quorn",
        common_phrase,
        "Why? Nine owls.",
        "Why?",
    ]
    docs = documents(
        spark,
        [
            f"{prose(i, 990 + i)} {text} {prose(50 + i, 990)}"
            for i, text in enumerate(snippets)
        ],
    )
    assert get_leaked_item_ids(find_leaks(docs, benchmark, answer_col="answer")) == [
        [0],
        [],
        [1],
        [],
        [3],
        [],
    ]


def test_flags_quotes_from_any_offset_in_long_item(spark):
    item = prose(1, 128)
    texts = [
        f"{prose(i, 40)} {' '.join(item.split()[i - 2 : i + 18])} {prose(-i, 9)}"
        for i in range(2, 111)
    ]
    assert (
        get_leaked_item_ids(
            find_leaks(documents(spark, texts), make_benchmark(spark, [item]))
        )
        == [[0]] * 109
    )


def test_question_or_answer_suffix_does_not_lower_match_threshold(spark):
    # The questions and texts are synthetic test data.
    question = "Which river flows through the old harbour town of Velmora?"
    answer = prose(7, 150)
    items = [
        (0, "What is the capital of the United States?", None),
        (1, question, answer),
    ]
    paraphrased = "Which river passes the harbour in Velmora?"
    texts = [
        "He was elected President of the United States in a landslide.",
        "He is the head of the United States.",
    ]
    docs = documents(
        spark,
        [
            *texts,
            f"{paraphrased} {answer[-60:]}",
            f"{paraphrased} {answer}",
            prose(0, 300),
        ],
    )
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    assert get_leaked_item_ids(find_leaks(docs, benchmark, answer_col="answer")) == [
        [],
        [],
        [],
        [1],
        [],
    ]


@pytest.mark.parametrize("corpus_terms", [50, None])
def test_paraphrase_detection_matches_sliding_window_lcs(spark, corpus_terms):
    rng, rule = random.Random(0), LeakRule()
    items = [rng.choices(VOCABULARY[300:], k=10 + i) for i in range(20)]
    paraphrases = [
        [word if rng.random() > i / 200 else "other" for word in items[i % 20]]
        for i in range(120)
    ]
    texts = [
        f"{prose(i, 1 + i % 40)} {' '.join(words)} {prose(500 + i, 20)}"
        for i, words in enumerate(paraphrases)
    ]

    def contains_leak(text: str, item: list[str]) -> bool:
        words = re.findall(r"\w+", text.lower())
        window_size = math.ceil(1.5 * len(item))
        max_lcs = max(
            lcs_length(item, words[start : start + window_size])
            for start in range(len(words))
        )
        return max_lcs >= max(rule.min_lcs * len(item), rule.min_common)

    expected = [
        [i for i, item in enumerate(items) if contains_leak(text, item)]
        for text in texts
    ]
    benchmark = make_benchmark(spark, list(map(" ".join, items)))
    assert 40 < sum(map(bool, expected)) < 100
    assert (
        get_leaked_item_ids(
            find_leaks(documents(spark, texts), benchmark, corpus_terms=corpus_terms)
        )
        == expected
    )


def test_breaks_ties_by_smallest_item_id(spark, tmp_path):
    item = prose(1, 30)
    corpus_dir = write_corpus(
        tmp_path, documents=[(0, item)], benchmark=[(9, item), (4, item), (6, item)]
    )
    assert queries.benchmark_contamination(spark, corpus_dir).select(
        "n_items", "item_id"
    ).collect() == [(3, 4)]
