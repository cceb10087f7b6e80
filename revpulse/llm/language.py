"""Language identification using kernel ridge regression with a string kernel.

The model uses the blended spectrum presence kernel: the number of character n-grams of length up to ``max_n`` that
two texts share, normalised so that self-similarity is 1. The Nyström method approximates the kernel matrix from
the similarities to a small set of landmark texts, and a one-vs-rest ridge regression is fitted for each language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from revpulse.errors import ConfigurationError
from revpulse.llm.algebra import ridge_inverse, whitening_matrix
from revpulse.llm.batches import map_texts, sum_arrays
from revpulse.llm.expressions import with_struct_fields
from revpulse.llm.words import Characters, Kind, mix_hash
from revpulse.sources.scratch import materialize

UNDETERMINED = "und"

# Limits on the model size and on the data collected to the driver during training.
MAX_LANGUAGES = 256
MAX_LANDMARKS = 1024

_NGRAM_HASH_BITS = 15
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_TEXTS_PER_BATCH = 32
_EXAMPLES_PER_TASK = 2000
_SOFTMAX_SCALE = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier with one column of n-gram weights per language.

    The kernel is an inner product of presence vectors, so the landmarks and their coefficients are premultiplied
    into these weights, and scoring a batch takes a single matrix product.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    max_n: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        features = ngram_presence(texts, self.max_n)
        scorable = features.any(axis=1) & bool(self.languages)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if scorable.any():
            logits = (_normalize_rows(features[scorable]) @ self.weights).astype(float)
            labels[scorable] = np.array(self.languages, object)[logits.argmax(axis=1)]
            scores[scorable] = 1 / np.exp(
                _SOFTMAX_SCALE * (logits - logits.max(axis=1, keepdims=True))
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    train_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    texts_per_language: int = 3000,
    landmarks: int = 512,
    max_n: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit the model on a hash-based sample of at most ``texts_per_language`` distinct texts per language.

    The ``landmarks`` are split evenly across languages. Rows with a null label, null text or text without letters
    are ignored, and duplicate rows count once. If no usable rows remain, the returned model has no languages.
    """
    if not 0 < landmarks <= MAX_LANDMARKS:
        raise ConfigurationError(f"landmarks must be between 1 and {MAX_LANDMARKS}")
    labelled_df = train_df.select(
        col(label_col).cast("string").alias("lang"), col(text_col).alias("text")
    )
    sample_df = _sample_per_language(
        labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}")),
        texts_per_language,
        max_n,
    )
    sample_counts = dict(sample_df.groupBy("lang").count().collect())
    languages = sorted(sample_counts)
    if not languages:
        return LanguageModel((), np.zeros((_NGRAM_BUCKETS, 0), np.float32), max_n)

    landmark_table = sample_df.filter(
        col("turn") <= math.ceil(landmarks / len(languages))
    ).toArrow()
    landmark_features = _unpack_ngrams(
        landmark_table.sort_by([("lang", "ascending"), ("turn", "ascending")])["grams"]
    )
    basis = _normalize_rows(landmark_features)
    landmarks_bc = train_df.sparkSession.sparkContext.broadcast(landmark_features)

    def compute_normal_equations(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        mask = landmarks_bc.value.any(axis=0)
        projection = _normalize_rows(landmarks_bc.value[:, mask]).T
        for start in range(0, len(batch), 8 * _TEXTS_PER_BATCH):
            chunk = batch.slice(start, 8 * _TEXTS_PER_BATCH)
            kernel = (
                _normalize_rows(_unpack_ngrams(chunk["grams"])).compress(mask, axis=1)
                @ projection
            ).astype(float)
            targets = chunk["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages, object
            )
            yield kernel.T @ np.hstack([kernel, targets])

    num_tasks = math.ceil(sum(sample_counts.values()) / _EXAMPLES_PER_TASK)
    sums = sum_arrays(
        sample_df.repartition(num_tasks),
        compute_normal_equations,
        (len(basis), len(basis) + len(languages)),
    )
    coefficients = _solve_ridge(
        (basis @ basis.T).astype(float), *np.hsplit(sums, [len(basis)]), ridge
    )
    return LanguageModel(
        tuple(languages), basis.T @ coefficients.astype(np.float32), max_n
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its softmax ``score`` (0 to 1). Texts are never truncated.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties go
    to the language that sorts first. All rows are kept, including duplicates, and empty input gives empty output.
    Existing ``lang_pred`` and ``score`` columns are overwritten; other columns are preserved.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)
    return_type = "struct<lang_pred: string, score: double>"
    prediction = map_texts(
        text_col,
        lambda texts: model_bc.value.predict(texts),
        return_type,
        max_rows=_TEXTS_PER_BATCH,
    )
    return with_struct_fields(docs_df, prediction)


def ngram_presence(texts: pa.Array, max_n: int) -> np.ndarray:
    """Return a boolean matrix of the hashed n-grams in each text, ignoring case and treating non-letters as spaces."""
    characters = Characters(
        pa.array(
            [" " * max_n + text + " " * max_n for text in texts.to_pylist()],
            pa.string(),
        )
    )
    letters = characters.folded() * (characters.kinds() <= Kind.UPPER)
    row_offsets = np.repeat(np.arange(len(texts)) * _NGRAM_BUCKETS, characters.sizes)
    features = np.zeros((len(texts), _NGRAM_BUCKETS), bool)
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for offset in range(max_n):
        hashes = mix_hash(hashes[:-1] + letters[offset:])
        features.ravel()[
            row_offsets[: len(hashes)] + (hashes >> (32 - _NGRAM_HASH_BITS))
        ] = True
    features[:, 0] = False  # N-grams without letters hash to bucket 0
    return features


def _sample_per_language(
    labelled_df: DataFrame, texts_per_language: int, max_n: int
) -> DataFrame:
    """Return a stratified sample with ``lang``, ``grams`` (packed presence vector) and ``turn`` (rank per language)."""
    labelled_df = labelled_df.withColumn("lot", xxhash64("text"))
    counts = (
        labelled_df.groupBy("lang")
        .agg(approx_count_distinct("lot"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ConfigurationError(f"the labels name more than {MAX_LANGUAGES} languages")
    fraction = lit(0.0)
    for language, count in counts:
        fraction = when(
            col("lang") == language, 1.5 * texts_per_language / count
        ).otherwise(fraction)

    def pack_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in np.packbits(ngram_presence(texts, max_n), axis=1)
            ],
            pa.binary(),
        )

    # Downsample and deduplicate before the shuffle to keep the window partitions of frequent languages small.
    sample_df = labelled_df.filter(pmod("lot", 1 << 40) / (1 << 40) < fraction)
    distinct_df = sample_df.select(
        "lang",
        "lot",
        map_texts("text", pack_ngrams, "binary", max_rows=64).alias("grams"),
    ).distinct()
    ranked_df = distinct_df.withColumn(
        "turn", row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )
    return materialize(ranked_df.filter(col("turn") <= texts_per_language).drop("lot"))


def _solve_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, moments: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ridge regression on the Nyström features, returning one coefficient per landmark and language."""
    whitener = whitening_matrix(landmark_kernel, 1e-5)
    return (
        whitener
        @ ridge_inverse(whitener.T @ gram @ whitener, ridge)
        @ whitener.T
        @ moments
    )


def _unpack_ngrams(ngrams: pa.Array) -> np.ndarray:
    packed = np.frombuffer(b"".join(ngrams.to_pylist()), np.uint8)
    return np.unpackbits(packed).view(bool).reshape(-1, _NGRAM_BUCKETS)


def _normalize_rows(features: np.ndarray) -> np.ndarray:
    counts = np.array([np.count_nonzero(row) for row in features], np.float32)
    return features.view(np.uint8) * (1 / np.sqrt(np.maximum(counts, 1)))[:, None]
