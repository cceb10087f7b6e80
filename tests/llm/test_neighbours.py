"""Tests for graph-based approximate nearest neighbour search, using exact search as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from revpulse.llm import neighbours, queries
from revpulse.llm.neighbours import build_index, measure_recall, search_index
from revpulse.llm.proximity_graph import NO_EDGE, GraphSettings, robust_prune
from revpulse.sources.scratch import materialize
from tests.llm.corpus import read_rows, write_corpus


def compute_recall(result_df, points: np.ndarray, query_ids: range) -> float:
    rows = (
        result_df.toArrow()
        .sort_by([("query_id", "ascending"), ("rank", "ascending")])
        .to_pylist()
    )
    assert [(row["query_id"], row["rank"]) for row in rows] == [
        (i, rank) for i in query_ids for rank in range(1, 11)
    ]
    distances = {i: np.linalg.norm(points - points[i], axis=1) for i in query_ids}
    assert [row["score"] for row in rows] == pytest.approx(
        [distances[r["query_id"]][r["vec_id"]] for r in rows], 1e-12
    )
    exact_neighbours = {
        i: np.argsort(query_distances)[1:11] for i, query_distances in distances.items()
    }
    return np.mean([row["vec_id"] in exact_neighbours[row["query_id"]] for row in rows])


def test_recall_on_corpus_embeddings(spark, large):
    points = np.array([row["embedding"] for row in read_rows(large, "embeddings")])
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, large), points, range(0, len(points), 100)
        )
        >= 0.97
    )


def test_recall_with_dense_cluster_and_multiple_shards_and_query_blocks(spark):
    points = np.random.default_rng(0).standard_normal((3000, 32))
    points[::3] *= 0.001
    points[::3] += 0.5
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": points.tolist()})
    )
    index = materialize(build_index(vectors, shard_rows=1000))
    assert sorted(
        vec_id for (ids,) in index.select("ids").collect() for vec_id in ids
    ) == list(range(3000))
    result_df = search_index(
        index, vectors.filter("vec_id % 50 = 0"), queries_per_block=25
    )
    assert compute_recall(result_df, points, range(0, 3000, 50)) >= 0.95
    narrow_beam_recall = compute_recall(
        search_index(index, vectors.filter("vec_id < 40"), beam=12), points, range(40)
    )
    assert (
        measure_recall(index, vectors.filter("vec_id < 40"), beam=12)
        == narrow_beam_recall
        < 1
    )


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, [1, 3]), (1.2, [1, 3, 4])])
def test_robust_prune_drops_occluded_edges_and_higher_alpha_keeps_long_edges(
    alpha, kept
):
    points = np.array([[0.0], [1.0], [2.0], [-3.0], [10.0]])
    (edges,) = robust_prune(
        points,
        np.array([0]),
        np.array([[4, 3, NO_EDGE, 2, 1]]),
        GraphSettings(alpha=alpha),
    )
    assert edges[edges != NO_EDGE].tolist() == kept


def test_search_handles_invalid_vectors_ties_and_few_candidates(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (5, [1.0, -2.0]),
        (9, [1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *((100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    result_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 9, 0.0),
        (0, 2, 5, 2.0),
        (0, 3, 7, 2.0),
    ]


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark, tmp_path):
    result_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=[(i, [1.0]) for i in range(199)])
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [
        *range(1, 11),
        *range(10),
    ]


def test_high_dimensional_vectors_use_smaller_shards_and_are_all_indexed(spark):
    rng = np.random.default_rng(0)
    points = [
        *rng.standard_normal((400, 2)).tolist(),
        *rng.standard_normal((400, 100)).tolist(),
    ]
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(800), "embedding": points})
    )
    shards = (
        build_index(vectors, shard_bytes=80_000)
        .groupBy("dimensions", "shard")
        .count()
        .collect()
    )
    assert [size for dimensions, _, size in shards if dimensions == 2] == [400]
    assert max(8 * dimensions * size for dimensions, _, size in shards) <= 80_000
    assert sum(size for _, _, size in shards) == 800


def test_oversized_shard_is_searched_with_wider_beam(spark, monkeypatch):
    points = np.random.default_rng(0).standard_normal((1600, 64)).tolist()
    nodes = build_index(
        spark.createDataFrame(pa.table({"vec_id": range(1600), "embedding": points}))
    ).toArrow()
    query_table = pa.table({"id": range(50), "vector": points[:50]})
    narrow_result, wide_result = (
        neighbours._search_shard(nodes, query_table, 10, beam) for beam in (12, 48)
    )
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    assert (
        neighbours._search_shard(nodes, query_table, 10, 12)
        == wide_result
        != narrow_result
    )
