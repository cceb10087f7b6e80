"""Latent semantic analysis (LSA) of passages, using a distributed randomised SVD of their TF-IDF matrix.

Texts are split into passages of ``PASSAGE_WORDS`` words, and words are hashed into a fixed number of term buckets.
The first pass counts the passages containing each term. The second multiplies a random matrix by ``AᵀA``, where
``A`` has one L2-normalised TF-IDF row per passage; each task computes the partial sum for its own rows. The right
singular vectors are recovered from that sketch alone (Tropp, Yurtsever, Udell and Cevher, 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from revpulse.llm.algebra import whitening_matrix
from revpulse.llm.batches import iter_text_slices, sum_arrays
from revpulse.llm.ragged import split_sizes_evenly, sizes_to_offsets, concat_ranges
from revpulse.llm.words import Characters, Runs

PASSAGE_WORDS = 32

# The bucket count bounds the size of everything that is collected or broadcast. Term 0 is reserved for padding.
_TERM_BITS = 18
NUM_TERM_BUCKETS = (1 << _TERM_BITS) + 1

# Rarer corpus terms barely affect the leading components, but each adds 512 bytes to every task's output.
CORPUS_TERMS = 8192

# Maximum number of rows summed at a time in a sparse product.
MAX_SUM_TERMS = 2 * PASSAGE_WORDS

_CACHE_BLOCK_ROWS = 512


@dataclass(frozen=True)
class LatentSpace:
    """LSA model storing each term's ``idf`` and row index in ``vectors``.

    Out-of-vocabulary terms map to row 0, which is all zeros.
    """

    idf: np.ndarray
    rows: np.ndarray
    vectors: np.ndarray
    passages: float

    def chance_occurrences(self, phrases: np.ndarray) -> np.ndarray:
        """Estimate how often each phrase (a padded row of terms) would occur in the texts if words were independent."""
        inverse_probs = np.where(
            phrases != 0, PASSAGE_WORDS * np.expm1(self.idf[phrases], dtype=float), 1
        )
        return (
            PASSAGE_WORDS * self.passages * np.exp(-np.log(inverse_probs).sum(axis=1))
        )

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project rows of up to ``MAX_SUM_TERMS`` terms into the latent space. ``vectors`` is already IDF-weighted."""
        (quantized, scale), indices = self._compact_vectors, self.rows.take(passages)
        return (
            _sparse_dense_product(
                quantized, indices[indices != 0], np.count_nonzero(indices, axis=1)
            )
            * scale
        )

    @cached_property
    def _compact_vectors(self) -> tuple[np.ndarray, np.float32]:
        return _to_fixed_point(self.vectors)


def fit_latent_space(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    rank: int = 120,
    oversampling: int = 8,
    power_iterations: int = 0,
    corpus_terms: int | None = CORPUS_TERMS,
    query_weight: float = 4.0,
    seed: int = 0,
) -> LatentSpace:
    """Fit the top ``rank`` components on the passages of two DataFrames, each with a non-null ``text`` column.

    ``queries_df`` holds the texts that will be searched for. Regardless of their number, their total weight is
    ``query_weight`` times that of the corpus; otherwise the space could not distinguish between them. The vocabulary
    consists of the query terms plus the ``corpus_terms`` most frequent corpus terms (all of them if None). Each
    power iteration costs an extra pass over the data.
    """
    texts_df = corpus_df.select("text", lit(0).alias("side")).union(
        queries_df.select("text", lit(1))
    )
    frequencies = sum_arrays(texts_df, _passage_frequencies, (2, NUM_TERM_BUCKETS))
    passage_counts, frequencies[:, 0] = frequencies[:, 0].copy(), 0
    idf = np.log1p((1 + passage_counts.sum()) / (1 + frequencies.sum(axis=0))).astype(
        np.float32
    )
    idf[0] = 0

    top_terms = np.argsort(-frequencies[0], kind="stable")[:corpus_terms]
    vocabulary = np.union1d(
        top_terms[frequencies[0, top_terms] > 0], np.flatnonzero(frequencies[1])
    )
    term_to_row = np.zeros(NUM_TERM_BUCKETS, np.int32)
    term_to_row[vocabulary] = np.arange(1, len(vocabulary) + 1)

    def build_space(basis: np.ndarray) -> LatentSpace:
        vectors = np.pad(basis * idf[vocabulary, None], ((1, 0), (0, 0))).astype(
            np.float32
        )
        return LatentSpace(idf, term_to_row, vectors, passage_counts.sum())

    sketch = np.random.default_rng(seed).standard_normal(
        (len(vocabulary), rank + oversampling)
    )
    if not len(vocabulary):
        return build_space(sketch)
    row_weights = np.array([1, query_weight]) / np.maximum(passage_counts, 1)
    for _ in range(power_iterations + 1):
        test_matrix = _orthonormalize(sketch)
        sketch = (
            _gram_product(texts_df, build_space(test_matrix), row_weights)[1:]
            * idf[vocabulary, None]
        )
    return build_space(singular_vectors(test_matrix, sketch)[:, :rank])


def singular_vectors(test_matrix: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Recover the right singular vectors of ``A`` from ``sketch = AᵀA @ test_matrix``.

    The vectors are returned as columns, in descending order of singular value.
    """
    factor = sketch @ whitening_matrix(
        (test_matrix.T @ sketch + sketch.T @ test_matrix) / 2, 1e-4
    )
    return _orthonormalize(factor)[:, ::-1]


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return the left singular vectors of a tall-and-skinny matrix, in ascending order of singular value."""
    return matrix @ whitening_matrix(matrix.T @ matrix, 1e-12)


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids."""
    return (hashes >> (32 - _TERM_BITS)).astype(np.int32) + 1


def split_passages(words: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into passages, returning padded rows of term ids and the row count per text."""
    return pad_rows(hashes_to_terms(words.hashes), words.counts, PASSAGE_WORDS)


def pad_rows(
    values: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each list into zero-padded rows of ``width``, returning the matrix and the row count per list."""
    row_counts = -(-sizes // width)
    matrix = np.zeros((row_counts.sum(), width), values.dtype)
    matrix.ravel()[
        concat_ranges(sizes_to_offsets(row_counts)[:-1] * width, sizes)
    ] = values
    return matrix, row_counts


def cap_term_frequency(passages: np.ndarray) -> np.ndarray:
    """Keep at most two occurrences of each term per row, so that a repeated word cannot dominate."""
    terms = np.sort(passages)
    terms[:, 2:] *= terms[:, 2:] != terms[:, :-2]
    return terms


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged."""
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]
    )


def _passages_by_source(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each source in a batch (``side`` 0 for corpus, 1 for queries) with its passages as sorted rows of terms."""
    for source in batch["side"].unique().to_pylist():
        texts = batch["text"].filter(batch["side"].to_numpy() == source)
        yield source, np.vstack(
            [
                np.sort(split_passages(Characters(texts[rows]).words())[0])
                for rows in iter_text_slices(texts)
            ]
        )


def _passage_frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Count the passages containing each term, per source. The padding term's slot stores the total passage count."""
    counts = np.zeros((2, NUM_TERM_BUCKETS))
    for source, passages in _passages_by_source(batch):
        counts[source] = np.bincount(
            passages[np.diff(passages, prepend=0) != 0], minlength=NUM_TERM_BUCKETS
        )
        counts[source, 0] = len(passages)
    yield counts


def _gram_product(
    texts_df: DataFrame, projection: LatentSpace, row_weights: np.ndarray
) -> np.ndarray:
    """Compute ``AᵀA @ projection``, leaving the caller to scale each output row by its IDF."""
    projection_bc = texts_df.sparkSession.sparkContext.broadcast(projection)

    def compute_partial_product(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        space = projection_bc.value
        for source, passages in _passages_by_source(batch):
            scales = (row_weights[source] / _squared_norms(passages, space.idf)).astype(
                np.float32
            )
            yield _scatter_add_rows(
                space.project(passages) * scales[:, None],
                space.rows[passages],
                len(space.vectors),
            )

    return sum_arrays(
        texts_df, compute_partial_product, projection.vectors.shape, sent_as=np.float32
    )


def _squared_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute ``|tf * idf|²`` for sorted rows of terms. A term's n-th occurrence adds ``2n - 1`` to ``tf²``."""
    positions = np.arange(passages.shape[1], dtype=np.int8)
    prior_counts = positions - np.maximum.accumulate(
        positions * (np.diff(passages, prepend=0) != 0), axis=1
    )
    return np.einsum(
        "ij,ij->i", np.square(idf)[passages], (2 * prior_counts + 1).astype(np.float32)
    )


def _sparse_dense_product(
    dense: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix by ``dense``, summing the dense rows selected by each list of ``indices``.

    Lists of similar size are processed together, one element per step, to avoid padding and large intermediates.
    """
    sums = np.empty((len(sizes), dense.shape[1]), dense.dtype)
    offsets = sizes_to_offsets(sizes)
    longest_first = np.argsort(-sizes, kind="stable")
    for rows in np.split(
        longest_first, range(_CACHE_BLOCK_ROWS, len(sizes), _CACHE_BLOCK_ROWS)
    ):
        block = np.zeros((len(rows), dense.shape[1]), dense.dtype)
        steps = np.arange(sizes[rows].max(initial=0))[:, None]
        for column, num_active in zip(
            indices.take(offsets[rows] + steps, mode="clip"),
            (sizes[rows] > steps).sum(axis=1),
        ):
            block[:num_active] += dense.take(column[:num_active], axis=0)
        sums[rows] = block
    return sums


def _scatter_add_rows(
    values: np.ndarray, targets: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute the transposed product by adding ``values[i]`` to the output at each non-zero index in ``targets[i]``."""
    entries = np.sort(
        (targets.astype(np.int64) << 32 | np.arange(len(targets))[:, None])[
            targets != 0
        ]
    )
    sizes = np.bincount(entries >> 32, minlength=num_rows)
    # Sum the long lists of frequent terms in chunks first to avoid int16 overflow.
    (quantized, scale), chunk_counts = _to_fixed_point(values), -(
        -sizes // MAX_SUM_TERMS
    )
    partial_sums = (
        _sparse_dense_product(
            quantized, entries & 0xFFFFFFFF, split_sizes_evenly(sizes, chunk_counts)
        )
        * scale
    )
    return _sparse_dense_product(
        partial_sums, np.arange(len(partial_sums)), chunk_counts
    )


def _to_fixed_point(values: np.ndarray) -> tuple[np.ndarray, np.float32]:
    """Return the values quantised to int16 and their scale, chosen so that summing ``MAX_SUM_TERMS`` cannot overflow.

    Sparse products are memory-bound, so halving the bytes halves the runtime. Rounding changes a cosine similarity
    by about 0.003.
    """
    scale = np.float32(
        np.abs(values).max(initial=1e-30) / (np.iinfo(np.int16).max // MAX_SUM_TERMS)
    )
    return np.rint(values / scale).astype(np.int16), scale
