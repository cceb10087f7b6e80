"""Tests for SimHash clustering (checked against brute force), Golay keys and connected components."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count_distinct, floor

from revpulse.errors import ConfigurationError
from revpulse.llm import queries
from revpulse.llm.components import connected_components
from revpulse.llm.golay import corrections, with_fuzzy_keys
from revpulse.llm.simhash import (
    near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.comparison import get_physical_plan
from tests.llm.corpus import column, documents, prose, read_rows


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(num_nodes: int, edges) -> list[int]:
    components = {node: {node} for node in range(num_nodes)}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return [min(components[node]) for node in range(num_nodes)]


def cluster_by_brute_force(hashes: list[int]) -> list[int]:
    pairs = combinations(range(len(hashes)), 2)
    return find_connected_components(
        len(hashes),
        ((a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= 4),
    )


def flip_random_bits(value: int, num_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def make_fingerprint_df(spark, hashes: list[int]):
    signed_hashes = np.array(hashes, np.uint64).view(np.int64).tolist()
    return spark.createDataFrame(
        enumerate(signed_hashes), "node long, fingerprint long"
    )


def test_golay_code_is_perfect_and_each_word_has_one_or_six_keys():
    assert sorted(map(len, corrections())) == [1] * 277 + [6] * 1771


def test_fingerprints_within_hamming_distance_four_share_a_key(spark):
    rng = random.Random(0)
    originals = [rng.getrandbits(64) for _ in range(10_000)]
    keyed_df = with_fuzzy_keys(
        make_fingerprint_df(
            spark,
            [
                value
                for original in originals
                for value in (original, flip_random_bits(original, 4, rng))
            ],
        )
    )
    counts_df = keyed_df.groupBy(floor(col("node") / 2).alias("pair"), "key").agg(
        count_distinct("node").alias("n")
    )
    assert counts_df.filter("n = 2").select("pair").distinct().count() == len(originals)


@pytest.mark.parametrize("slice_rows", [20_000, 40])
def test_edges_preserve_connectivity_in_dense_near_duplicate_clusters(
    spark, slice_rows
):
    rng = random.Random(1)
    centres = [0, rng.getrandbits(64)]
    hashes = list(
        {
            flip_random_bits(centre, rng.randrange(9), rng)
            for centre in centres
            for _ in range(400)
        }
    )
    edges = near_duplicate_edges(
        make_fingerprint_df(spark, hashes), slice_rows=slice_rows
    ).collect()
    assert find_connected_components(len(hashes), edges) == cluster_by_brute_force(
        hashes
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    shuffled = random.Random(2).sample(range(60), 60)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(60, 91)),
        *((199, node) for node in range(95, 199)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (93, 93), (92, None)], "one long, other long"
    )
    roots = dict(connected_components(edges_df, edges_per_task=20).collect())
    assert [roots.get(node, node) for node in range(200)] == find_connected_components(
        200, edges
    )


def test_near_duplicates_match_brute_force_on_corpus(spark, medium):
    hashes = [
        compute_reference_simhash(document["text"])
        for document in read_rows(medium, "documents")
    ]
    result = queries.near_duplicates(spark, medium).toArrow().sort_by("doc_id")
    assert result["fingerprint"].to_pylist() == [f"{value:016x}" for value in hashes]
    assert result["component_id"].to_pylist() == cluster_by_brute_force(hashes)


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a b c",
        "a b c d",
        "A\x0bb\rc  d e",
        "É é\xa0x\x1cy z w",
        prose(0, 100_000),
    ]
    actual = column(
        documents(spark, texts).withColumn("print", fingerprint("text")), "print"
    )
    assert [value % 2**64 for value in actual] == [
        compute_reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_handles_null_and_duplicate_ids_and_texts(spark, configure, broadcast_bytes):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    first, second, third = (prose(seed, 2000) for seed in range(3))
    texts = [None, "", first, first, first + " more", second, second, first, third]
    docs = documents(spark, texts, ids=[1, 2, 3, 3, 4, 4, 5, None, None])
    groups = (
        near_duplicate_groups(docs)
        .fillna(-1)
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(groups) == [
        (-1, -1),
        (-1, 3),
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 3),
        (4, 3),
        (5, 3),
    ]
    assert column(drop_near_duplicates(docs), "doc_id") == [1, 3, None, None]


def test_drops_near_duplicates_without_shuffling_texts(spark, small):
    rows = read_rows(small, "documents")
    roots = set(
        cluster_by_brute_force([compute_reference_simhash(row["text"]) for row in rows])
    )
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{small}/documents.parquet")
    )
    assert (
        deduplicated_df.toArrow().sort_by("doc_id").to_pylist()
        == [rows[i] for i in sorted(roots)]
        != rows
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_rejects_max_distance_above_supported_limit(spark):
    with pytest.raises(ConfigurationError):
        near_duplicate_edges(make_fingerprint_df(spark, [0]), max_distance=5)
