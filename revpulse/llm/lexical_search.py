"""Exact BM25 ranking of all documents for many queries, using integer arithmetic.

Queries are broadcast in blocks of bounded size. For each block:

1. Scan the texts once to get each document's length and term frequencies for the block's terms.
2. Aggregate these into corpus statistics, which are used to mine the term sets worth sharing across queries.
3. Score each partition with the :class:`~revpulse.llm.term_sharing.SharingGraph` and keep its top k per query.

Documents are never grouped by term, so a word that appears in every document causes no data skew. Only each
partition's top-k documents are shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, isnotnull, length, size

from revpulse.errors import ConfigurationError
from revpulse.functions.basics import fill_null
from revpulse.llm.batches import (
    iter_query_blocks,
    map_batches,
    iter_text_slices,
    sum_arrays,
)
from revpulse.llm.ragged import (
    as_bytes,
    as_lists,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from revpulse.llm.term_sharing import SharingGraph
from revpulse.operators.frames import union_by_name
from revpulse.operators.ranking import top_per_group
from revpulse.sources.scratch import materialize

# Maximum size of a query block that is collected and broadcast at once. A larger query gets its own block.
BLOCK_BYTES = 1 << 20

# Limits on the accumulators and postings that a task keeps in memory at once.
_CELLS_PER_BATCH = 1 << 22
_SLICE_BYTES = 1 << 20

# Tokeniser lookup table: lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps all other bytes to 0.
_TERM_BYTES = np.array(
    [bytes([b]).lower()[0] * (b > 0x7F or bytes([b]).isalnum()) for b in range(256)],
    np.uint8,
)

_RESULT_SCHEMA = "item_id long, rank int, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 parameters: ``k1`` in tenths and ``b`` in percent. Scores are scaled by 1e9."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ConfigurationError(
                f"k1 must not be negative and b must lie between 0 and 100 percent: {self}"
            )

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the inverse document frequencies, scaled by 1e3."""
        return np.floor(1000 * np.log((2 * num_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def length_factors(
        self, lengths: np.ndarray, num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return ``1 - b + b * length / mean length`` in percent, using Python integers to avoid int64 overflow."""
        scaled_lengths = (
            lengths.astype(object) * (self.b_percent * num_docs) // total_length
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def saturated(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequency ``tf / (tf + k1 * length factor)``, scaled by 1e6."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def rank_documents(
    docs_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    formula: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents with a positive BM25 score for each query.

    ``queries_df`` must have ``item_id`` and ``text``. The output columns are ``item_id``, ``rank`` (1-based),
    ``doc_id`` and ``score``. Terms are runs of ASCII letters, digits and non-ASCII characters, with only A to Z
    lowercased. Each term is weighted by its frequency in the query. Ties are broken by ascending document id.

    Null and empty texts have no terms: such documents are ignored and such queries return no rows. An empty corpus
    also returns no rows. Texts are never truncated and use up to 30 bytes of memory per input byte. Duplicate
    documents are counted and ranked separately; documents with a null id contribute to the statistics but are not
    ranked. Identical queries are deduplicated, while queries that share only their id (including null) are ranked
    independently. Other columns are not read.
    """
    if k < 1:
        raise ConfigurationError(f"k must be positive, not {k}")
    corpus_df = _select_id_and_bytes(docs_df, id_col, text_col)
    distinct_queries_df = (
        _select_id_and_bytes(queries_df, "item_id", "text")
        .filter(length("text") > 0)
        .distinct()
    )
    blocks = iter_query_blocks(
        distinct_queries_df, lambda query: len(query.text), block_bytes
    )
    # Materialise each block before starting the next, so that no executor holds two blocks at once.
    ranked_dfs = [
        materialize(_rank_block(corpus_df, block, k, formula)) for block in blocks
    ]
    return (
        union_by_name(*ranked_dfs)
        if ranked_dfs
        else docs_df.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise non-null texts, returning a flat binary array of terms and the term count per text."""
    data, sizes = as_bytes(pc.binary_join_element_wise(texts, b"", b" "))
    normalized = _TERM_BYTES.take(data)
    term_mask = normalized != 0
    boundaries = np.flatnonzero(np.diff(term_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(normalized[term_mask]),
    ]
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return terms, np.diff(starts.searchsorted(sizes_to_offsets(sizes)))


@dataclass(frozen=True)
class _Scorer:
    """BM25 scorer holding one query block and the corpus statistics."""

    item_ids: pa.Array
    graph: SharingGraph
    formula: Bm25
    weights: np.ndarray
    documents: int
    total_length: int

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a score matrix with one row per query and one column per document."""
        terms, term_freqs = (
            batch[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        doc_indices = owners(batch["terms"].value_lengths().to_numpy())
        length_factors = self.formula.length_factors(
            batch["length"].to_numpy(), self.documents, self.total_length
        )
        term_scores = self.weights[terms] * self.formula.saturated(
            term_freqs, length_factors[doc_indices]
        )
        return self.graph.evaluate(terms, doc_indices, term_scores, len(batch))


class _TopKAccumulator:
    """Running top ``k`` documents per query, stored as rows of (query index, score, document id)."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.k = k
        self.rows = np.empty((0, 3), np.int64)
        self._least = np.ones(num_queries, np.int64)

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge a score matrix with one column per document into the running top ``k``."""
        if len(doc_ids) > self.k and self._least.min() == 1:
            self._least = np.maximum(
                self._least, np.partition(scores, -self.k)[:, -self.k]
            )
        query_idx, doc_idx = np.nonzero(scores >= self._least[:, None])
        rows = np.vstack(
            [
                self.rows,
                np.column_stack(
                    [query_idx, scores[query_idx, doc_idx], doc_ids[doc_idx]]
                ),
            ]
        )
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        ranks = concat_ranges(1, np.bincount(rows[:, 0]))
        self.rows, kth_rows = rows[ranks <= self.k], rows[ranks == self.k]
        self._least[kth_rows[:, 0]] = kth_rows[:, 1]


def _rank_block(
    corpus_df: DataFrame, block: list[Row], k: int, formula: Bm25
) -> DataFrame:
    broadcast = corpus_df.sparkSession.sparkContext.broadcast
    terms, sizes = split_terms(pa.array([query.text for query in block], pa.binary()))
    encoded_terms = terms.dictionary_encode()
    count_terms = partial(_count_terms, broadcast(encoded_terms.dictionary))
    counts_df = materialize(
        map_batches(
            corpus_df,
            count_terms,
            "id long, length long, terms array<int>, counts array<int>",
        )
    )
    doc_freqs, num_docs, total_length = _corpus_statistics(
        counts_df, len(encoded_terms.dictionary)
    )

    terms_by_query = np.split(encoded_terms.indices.to_numpy(), np.cumsum(sizes)[:-1])
    queries = [
        Counter(term_ids[doc_freqs[term_ids] > 0].tolist())
        for term_ids in terms_by_query
    ]
    item_ids = pa.array([query.id for query in block], pa.int64())
    graph = SharingGraph(queries, doc_freqs.tolist())
    scorer = _Scorer(
        item_ids,
        graph,
        formula,
        formula.weights(doc_freqs, num_docs),
        num_docs,
        total_length,
    )

    candidates_df = counts_df.filter(isnotnull("id") & (size("terms") > 0))
    rank_partition = partial(_top_k_per_partition, broadcast(scorer), k)
    local_top_k_df = map_batches(
        candidates_df,
        rank_partition,
        "query long, item_id long, doc_id long, score long",
    )
    top_k_df = top_per_group(
        local_top_k_df, "query", [desc("score"), col("doc_id")], k, row_id="doc_id"
    )
    return top_k_df.select("item_id", col("position").alias("rank"), "doc_id", "score")


def _count_terms(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's length in terms, with the ids and frequencies of its in-vocabulary terms."""
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], _SLICE_BYTES)
    ):
        terms, lengths = split_terms(docs["text"])
        term_ids = pc.index_in(terms, vocabulary.value).fill_null(-1).to_numpy()
        entries, counts = np.unique(
            (owners(lengths) << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        sizes = np.bincount(entries >> 32, minlength=len(docs))
        cols = {
            "terms": as_lists(entries.astype(np.int32), sizes),
            "counts": as_lists(counts.astype(np.int32), sizes),
        }
        yield pa.record_batch({"id": docs["id"], "length": lengths, **cols})


def _corpus_statistics(
    counts_df: DataFrame, vocabulary_size: int
) -> tuple[np.ndarray, int, int]:
    """Return the document frequencies, the number of documents with at least one term, and their total length."""

    def compute_batch_stats(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        lengths = batch["length"].to_numpy()
        doc_freqs = np.bincount(
            batch["terms"].flatten().to_numpy(), minlength=vocabulary_size
        )
        yield np.append(doc_freqs, [np.count_nonzero(lengths), lengths.sum()])

    sums = sum_arrays(
        counts_df.select("length", "terms"), compute_batch_stats, (vocabulary_size + 2,)
    ).astype(np.int64)
    return sums[:-2], int(sums[-2]), int(sums[-1])


def _top_k_per_partition(
    shared: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scorer: _Scorer = shared.value
    top_k = _TopKAccumulator(scorer.graph.queries, k)
    chunk_size = max(
        _CELLS_PER_BATCH // (scorer.graph.nodes + len(scorer.graph.terms)), 1
    )
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        top_k.offer(scorer.scores(chunk), chunk["id"].to_numpy())
    queries, scores, ids = top_k.rows.T
    yield pa.record_batch(
        {
            "query": queries,
            "item_id": scorer.item_ids.take(queries),
            "doc_id": ids,
            "score": scores,
        }
    )


def _select_id_and_bytes(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(
        col(id_col).cast("long").alias("id"),
        fill_null(text_col, "").cast("binary").alias("text"),
    )
