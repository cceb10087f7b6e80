"""Approximate nearest neighbour search by Euclidean distance, using sharded robust-pruned graphs.

Vectors are hash-partitioned by id into bounded-size shards, so clusters and duplicate vectors do not cause skew.
Each shard has its own graph. Queries are broadcast to the stored shards in bounded-size blocks, so additional queries
never copy or reshuffle the index, and only each task's top candidates are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from revpulse.llm.batches import iter_query_blocks, map_batches, prepare_workers
from revpulse.llm.proximity_graph import (
    NO_EDGE,
    GraphSettings,
    beam_search,
    build_graph,
)
from revpulse.llm.ragged import (
    as_lists,
    as_matrix,
    owners,
    concat_ranges,
    rows_as_lists,
)
from revpulse.operators.frames import union_by_name
from revpulse.sources.scratch import materialize
from revpulse.sources.sizes import get_shuffle_partitions

SHARD_ROWS = 8192

# Memory budget for a shard's vectors as doubles. Building or searching its graph takes several times as much.
SHARD_BYTES = 32 << 20

# Beam width for shards of up to SHARD_ROWS nodes.
BEAM_WIDTH = 128

# Size limits for each block of queries that is collected and broadcast.
QUERIES_PER_BLOCK = 65_536
BLOCK_VALUES = 1 << 22

_QUERIES_PER_BATCH = 4096

_INDEX_SCHEMA = "dimensions int, shard long, node long, ids array<long>, vector array<double>, edges array<int>"
_QUERY_SCHEMA = pa.schema(
    {"id": pa.int64(), "vector": pa.list_(pa.float64()), "dimensions": pa.int32()}
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build the graph index as a storable DataFrame with one row per node, including its ids and out-edges.

    Shards average at most ``shard_rows`` vectors, or fewer if needed to fit ``shard_bytes``. Identical vectors in a
    shard share a node, and input rows are deduplicated. Rows with a null id are dropped, as are vectors that are
    null, empty, all-zero or contain a null or non-finite component. If no valid rows remain, the index is empty and
    searches return no results. Other columns are ignored, regardless of their names.
    """
    prepare_workers(vectors.sparkSession)
    df = _select_valid_vectors(vectors, id_col, vector_col).withColumn(
        "shard", _shard_id(vectors.count(), shard_rows, shard_bytes)
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        unique_vectors, node_ids = np.unique(
            as_matrix(shard["vector"].combine_chunks()), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        points = unique_vectors[np.argsort(permutation)]
        node_ids = permutation[node_ids.ravel()]
        ids = as_lists(
            shard["id"].to_numpy()[np.argsort(node_ids, kind="stable")],
            np.bincount(node_ids),
        )
        edges = build_graph(points - np.median(points, axis=0), settings).astype(
            np.int32
        )
        key_cols = {
            name: shard[name][: len(points)] for name in ("dimensions", "shard")
        }
        graph_cols = {
            "ids": ids,
            "vector": rows_as_lists(points),
            "edges": rows_as_lists(edges),
        }
        return pa.table(key_cols | {"node": np.arange(len(points))} | graph_cols)

    # Set the partition count explicitly so Spark does not coalesce these small but compute-heavy partitions.
    keys = ["dimensions", "shard"]
    return (
        df.repartition(get_shuffle_partitions(vectors.sparkSession), *keys)
        .groupBy(keys)
        .applyInArrow(build_shard_graph, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    beam: int | None = BEAM_WIDTH,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``score`` is the exact distance in double precision, with ties broken by ascending id. A query never matches its
    own id or vectors of a different dimension. Queries are filtered and deduplicated as in :func:`build_index`.
    For shards larger than ``SHARD_ROWS``, ``beam`` scales with the square root of the shard size to maintain recall.
    If ``beam`` is ``None``, the graphs are ignored and the search is brute force. The index is read once.
    """
    spark = index.sparkSession
    keys = ["dimensions", "shard"]
    shards = materialize(
        index.repartition(get_shuffle_partitions(spark), *keys).sortWithinPartitions(
            *keys, "node"
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))

    def select_top_k(matches: DataFrame) -> DataFrame:
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )

    def search_block(block: list[Row]) -> DataFrame:
        block_bc = spark.sparkContext.broadcast(
            pa.Table.from_pylist([row.asDict() for row in block], _QUERY_SCHEMA)
        )
        matches = map_batches(
            shards,
            partial(_search_shards, block_bc, k, beam),
            from_arrow_schema(_RESULT_SCHEMA).toDDL(),
        )
        # Materialize each block's results before starting the next, so no executor holds two blocks at once.
        return materialize(select_top_k(matches))

    def get_block_fraction(query: Row) -> float:
        return max(query.dimensions / BLOCK_VALUES, 1 / queries_per_block)

    blocks = iter_query_blocks(
        _select_valid_vectors(queries, id_col, vector_col), get_block_fraction, 1
    )
    first_df, *other_dfs = list(map(search_block, blocks)) or [search_block([])]
    return select_top_k(union_by_name(first_df, *other_dfs)) if other_dfs else first_df


def measure_recall(
    index: DataFrame, queries: DataFrame, beam: int = BEAM_WIDTH, **options: str | int
) -> float:
    """Return the recall of :func:`search_index` against brute-force search, or 1 if there are no true neighbours."""
    ann_df = search_index(index, queries, beam=beam, **options).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    exact_df = search_index(index, queries, beam=None, **options).join(
        ann_df, ["query_id", "vec_id"], "left"
    )
    hits, total = exact_df.agg(F.count("found"), F.count("*")).first()
    return hits / total if total else 1.0


def _search_shards(
    block: Broadcast, k: int, beam: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        queries = block.value.filter(pc.field("dimensions") == shard["dimensions"][0])
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            yield from _search_shard(
                shard, queries.slice(start, _QUERIES_PER_BATCH), k, beam
            ).to_batches()


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the shards of a sorted partition one at a time. Node 0 marks the start of each shard."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        node_ids = batch["node"].to_numpy()
        for start, stop in pairwise(
            np.union1d(np.flatnonzero(node_ids == 0), [0, len(batch)])
        ):
            if buffer and node_ids[start] == 0:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch[start:stop])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int | None
) -> pa.Table:
    points, edges, queries = (
        as_matrix(column.combine_chunks())
        for column in (shard["vector"], shard["edges"], block["vector"])
    )
    ids = shard["ids"].combine_chunks()
    flat_ids = ids.values.to_numpy()
    id_offsets = ids.offsets.to_numpy()[:-1]
    if beam:
        centre = np.median(points, axis=0)
        scaled_beam = round(beam * math.sqrt(len(points) / SHARD_ROWS))
        candidates = beam_search(
            points - centre, edges, queries - centre, max(beam, scaled_beam, k + 1)
        )
    else:
        ranked = (
            np.lexsort((flat_ids[id_offsets], np.linalg.norm(points - query, axis=1)))
            for query in queries
        )
        candidates = np.array([order[: k + 1].tolist() for order in ranked])
    distances = np.column_stack(
        [np.linalg.norm(points[column] - queries, axis=1) for column in candidates.T]
    )

    # A node's ids are sorted and equidistant, so only the first k + 1 are needed (one may be the query's own id).
    query_idx, candidate_idx = np.nonzero(candidates != NO_EDGE)
    node_ids = candidates[query_idx, candidate_idx]
    id_counts = np.minimum(ids.value_lengths().to_numpy()[node_ids], k + 1)
    vec_ids = flat_ids[concat_ranges(id_offsets[node_ids], id_counts)]
    query_idx, scores = (
        query_idx[owners(id_counts)],
        distances[query_idx, candidate_idx][owners(id_counts)],
    )

    query_ids = block["id"].to_numpy()[query_idx]
    order = np.lexsort((vec_ids, scores, query_idx))
    order = order[vec_ids[order] != query_ids[order]]
    top_k = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
    return pa.table(
        [query_ids[top_k], vec_ids[top_k], scores[top_k]], schema=_RESULT_SCHEMA
    )


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    ).distinct()
    return valid_df.select(
        "id", col("vector").cast("array<double>"), size("vector").alias("dimensions")
    )


def _shard_id(count: int, shard_rows: int, shard_bytes: int) -> Column:
    shards_by_size = ceil(
        col("dimensions") * (count * np.dtype(float).itemsize / shard_bytes)
    )
    return pmod(
        xxhash64("id", "vector"),
        greatest(shards_by_size, lit(max(math.ceil(count / shard_rows), 1))),
    )
