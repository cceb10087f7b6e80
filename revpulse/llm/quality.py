"""A quality classifier: Gaussian-kernel ridge regression over document statistics, calibrated to a probability.

Random Fourier features approximate the kernel, so the fit is linear: every task sums the normal equations of its
labelled documents, and one small system is solved. Isotonic regression then maps ridge scores to the fraction of
high-quality documents. It is fitted on leave-one-out scores to avoid leakage from each document's own label.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, stddev_pop, struct

from revpulse.llm.algebra import ridge_inverse
from revpulse.llm.batches import map_texts, map_values, sum_arrays
from revpulse.llm.ragged import as_matrix, rows_as_lists
from revpulse.llm.statistics import STATISTICS, document_statistics
from revpulse.sources.scratch import materialize
from revpulse.sources.sizes import is_small

MIN_SCORE = 0.7

_EXAMPLES_PER_TASK = 20_000
_EXAMPLES_PER_BATCH = 2000

# Ridge scores are clipped to [-1, 2] and binned at this width, which bounds the rows collected for calibration.
_BIN_WIDTH = 0.002

# Standard deviation floor, so that a statistic that is nearly constant in training does not make other texts outliers.
_MIN_SPREAD = 0.03


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random Fourier features for the kernel ``exp(-|(x - y) / length_scales|**2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted on mean-centred labels, and the calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability of label 1."""

        def score_batch(texts: pa.Array) -> pa.Array:
            ridge_scores = (
                self.mean_label
                + self.features(document_statistics(texts)) @ self.weights
            )
            return pa.array(np.interp(ridge_scores, *self.curve))

        return map_texts(text, score_batch, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    features: int = 512,
    bandwidth: float = 5.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all documents labelled 0 or 1 in ``labels``; ``bandwidth`` is in standard deviations.

    Null labels and labels with a null or unmatched id are ignored, and duplicate rows count once. A document labelled
    both 0 and 1 contributes one example per class. With no labelled documents the model scores everything 1, as it
    has no basis for rejecting a text.
    """
    examples = materialize(
        _build_training_examples(docs, labels, id_col, text_col, label_col)
    )
    stddev_expr = array(
        *(stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS)))
    )
    n_examples, mean_label, stddevs = examples.agg(
        F.count("*"), avg("label"), stddev_expr
    ).first()
    feature_map = FourierFeatures.draw(
        bandwidth * np.fmax(np.array(stddevs, float), _MIN_SPREAD), features, seed
    )
    if not n_examples:
        return QualityModel(
            feature_map, np.zeros(features), 1.0, (np.ones(1), np.ones(1))
        )
    examples = examples.coalesce(math.ceil(n_examples / _EXAMPLES_PER_TASK))

    def iter_training_blocks(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(batch), _EXAMPLES_PER_BATCH):
            block = batch.slice(start, _EXAMPLES_PER_BATCH)
            yield feature_map(as_matrix(block["statistics"])), block[
                "label"
            ].to_numpy() - mean_label

    def compute_normal_equations(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            np.column_stack([x.T @ x, x.T @ y]) for x, y in iter_training_blocks(batch)
        )

    normal_equations = sum_arrays(
        examples, compute_normal_equations, (features, features + 1)
    )
    inverse = ridge_inverse(normal_equations[:, :-1], ridge)
    weights = inverse @ normal_equations[:, -1]

    def compute_leave_one_out_scores(rows: pa.StructArray) -> pa.Array:
        scores = []
        for x, y in iter_training_blocks(pa.RecordBatch.from_struct_array(rows)):
            leverage = (x @ inverse * x).sum(axis=1)
            scores.append(mean_label + (x @ weights - leverage * y) / (1 - leverage))
        return pa.array(np.concatenate(scores).clip(-1, 2))

    score = map_values(
        struct("statistics", "label"), compute_leave_one_out_scores, "double"
    )
    binned = examples.select(
        (F.round(score / _BIN_WIDTH) * _BIN_WIDTH).alias("score"), "label"
    )
    bins = binned.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
    return QualityModel(
        feature_map, weights, mean_label, fit_isotonic_curve(sorted(bins))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``score`` (0 to 1, computed on the full text) and ``predicted`` (1 if ``score >= min_score``, else 0).

    Texts may have any length. A null text is scored as empty, and identical texts get the same score. All rows are
    preserved, including duplicates, and empty input gives empty output. Existing ``score`` and ``predicted`` columns
    are overwritten; other columns are unchanged.
    """
    scored = docs.withColumn("score", model.score(text_col))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts to be high quality, unchanged and without a shuffle."""
    return docs.filter(model.score(text_col) >= min_score)


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve with the pool adjacent violators algorithm and return its breakpoints as x and y.

    ``bins`` holds (score, example count, positive count) tuples in ascending score order.
    """
    pools: list[tuple[float, float, int, int]] = []
    for score, count, positives in bins:
        low = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            low, _, prev_count, prev_positives = pools.pop()
            count, positives = count + prev_count, positives + prev_positives
        pools.append((low, score, count, positives))
    breakpoints = {
        edge: positives / count
        for low, high, count, positives in pools
        for edge in (low, high)
    }
    return np.array(list(breakpoints)), np.array(list(breakpoints.values()))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str
) -> DataFrame:
    """Return ``statistics`` and ``label`` for the labelled documents. Texts are never shuffled."""
    valid_labels = labels.filter(col(label_col).isin(0, 1))
    valid_labels = valid_labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    if is_small(valid_labels):
        texts = texts.join(broadcast(valid_labels), "id", "left_semi")
    statistics = map_texts(
        "text", lambda batch: rows_as_lists(document_statistics(batch)), "array<double>"
    )
    return (
        texts.select("id", statistics.alias("statistics"))
        .distinct()
        .join(valid_labels.distinct(), "id")
        .drop("id")
    )
