"""Test BM25 search against a brute-force reference that scores every item-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from revpulse.llm import queries
from revpulse.llm.lexical_search import Bm25, rank_documents
from revpulse.llm.statements import BENCHMARK_SEARCH
from revpulse.llm.term_sharing import Node, SharingGraph, mine_shared_sets
from tests.comparison import assert_same_rows, query, rows
from tests.llm.corpus import documents, prose


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def rank_by_brute_force(
    docs: list[tuple], items: list[tuple], k: int, k1: int = 12, b: int = 25
) -> Counter:
    doc_term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(doc_term_freqs)
    n_tokens = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def score(terms: list[bytes], term_freqs: Counter) -> int:
        length_factor = 100 - b + b * term_freqs.total() * n_docs // n_tokens
        weights = (
            (
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1))),
                term_freqs[t],
            )
            for t in terms
        )
        return sum(
            idf * (10**9 * tf // (1000 * tf + k1 * length_factor))
            for idf, tf in weights
            if tf
        )

    ranking = Counter()
    for item_id, text in set(items):
        terms = tokenize(text)
        top_k = sorted(
            (-score(terms, term_freqs), doc_id)
            for doc_id, term_freqs in doc_term_freqs
            if doc_id is not None
        )[:k]
        ranking.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
            if neg_score
        )
    return ranking


def collect_ranking(spark, docs: list[tuple], items: list[tuple], **options) -> Counter:
    def make_df(pairs: list[tuple]):
        df = documents(spark, [text for _, text in pairs], [key for key, _ in pairs])
        return df.withColumns(
            dict.fromkeys(["id", "rank", "score", "terms", "query"], lit("mine"))
        )

    return Counter(
        rows(
            rank_documents(
                make_df(docs),
                make_df(items).withColumnRenamed("doc_id", "item_id"),
                **options,
            )
        )
    )


def test_extracts_shared_term_sets_into_reusable_nodes():
    terms_a, terms_b = {0: 1, 1: 1}, {2: 1, 3: 2}
    assert mine_shared_sets(
        [terms_a | {4: 1}, terms_a | terms_b, terms_b | {0: 5}], costs=[90, 80, 9, 8, 1]
    ) == [
        Node([(0, 1), (1, 1)]),
        Node([(2, 1), (3, 2)]),
        Node([(4, 1)], inputs=[0]),
        Node([], inputs=[0, 1]),
        Node([(0, 5)], inputs=[1]),
    ]


@given(
    st.lists(
        st.dictionaries(st.integers(0, 40), st.integers(1, 2)), min_size=1, max_size=60
    ),
    st.integers(0, 99),
)
@settings(deadline=None)
def test_sharing_graph_matches_matrix_product(query_term_freqs, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 10**12, (41, 7)) * (rng.random((41, 7)) < 0.5)
    query_matrix = np.array(
        [
            [term_freqs.get(term, 0) for term in range(41)]
            for term_freqs in query_term_freqs
        ]
    )
    graph, (terms, docs) = SharingGraph(
        query_term_freqs, np.count_nonzero(values, axis=1).tolist()
    ), np.nonzero(values)
    assert (
        graph.evaluate(terms, docs, values[terms, docs], 7) == query_matrix @ values
    ).all()


def test_term_sharing_avoids_most_posting_reads_for_zipfian_queries():
    rng = random.Random(0)
    costs = np.array([10**6 // rank for rank in range(1, 5001)])
    query_term_freqs = [
        Counter(rng.choices(range(5000), costs.tolist(), k=30)) for _ in range(300)
    ]
    baseline_cost = sum(
        costs[list(term_freqs)].sum() for term_freqs in query_term_freqs
    )
    assert (
        costs[SharingGraph(query_term_freqs, costs.tolist()).terms].sum()
        < 0.35 * baseline_cost
    )


@pytest.mark.parametrize("block_bytes", [1500, 1 << 20])
def test_handles_ties_duplicates_and_edge_cases_across_block_sizes(
    spark, configure, block_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    edge_cases = [None, "", "?!", "Éa_b É1\xa0x ÉA", prose(1, 200_000)]
    docs = list(
        enumerate(
            [
                *(prose(seed, 5 + seed) for seed in range(80)),
                *[prose(7, 12)] * 40,
                *edge_cases,
            ]
        )
    )
    docs = [*reversed(docs), docs[3], (None, prose(3, 8))]
    items = [(item_id, prose(item_id, 12)) for item_id in range(20)]
    items += [items[0], (1, "éa Éa ÉA b"), (None, prose(5, 9)), (33, prose(2, 900))]
    items += [(30, None), (31, "..."), (32, "unheard")]
    assert collect_ranking(
        spark, docs, items, k=5, block_bytes=block_bytes
    ) == rank_by_brute_force(docs, items, 5)


def test_supports_custom_bm25_parameters(spark):
    docs = [(doc_id, prose(doc_id, 30 + doc_id)) for doc_id in range(30)]
    items = [(0, prose(3, 9))]
    assert collect_ranking(
        spark, docs, items, k=50, formula=Bm25(20, 75)
    ) == rank_by_brute_force(docs, items, 50, 20, 75)


def test_very_common_term_has_zero_idf(spark):
    docs = [(doc_id, "the") for doc_id in range(1000)] + [(1000, "the end")]
    assert [
        row[:3] for row in collect_ranking(spark, docs, [(0, "the"), (1, "The End")])
    ] == [(1, 1, 1000)]


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), ([None, "!"], ["a"]), (["a"], []), (["a"], ["!"])]
)
def test_returns_no_rows_when_documents_or_queries_have_no_tokens(spark, texts, asked):
    assert not collect_ranking(spark, list(enumerate(texts)), list(enumerate(asked)))


def test_length_factors_do_not_overflow_on_large_corpus():
    assert Bm25().length_factors(np.array([10**8]), 10**11, 10**14).tolist() == [
        75 + 25 * 10**5
    ]


def test_benchmark_search_matches_reference_sql(spark, medium):
    assert_same_rows(
        queries.benchmark_search(spark, medium).toArrow(),
        query(medium, BENCHMARK_SEARCH),
    )
