"""Tests for the quality classifier, including feature extraction and calibration."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from revpulse.llm import queries
from revpulse.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from revpulse.llm.statistics import STATISTICS, document_statistics
from tests.llm.corpus import column, documents, prose, read_rows, write_corpus


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_statistics_match_hand_computed_values():
    empty_stats, text_stats = document_statistics(
        pa.array(["", "Go go GO go.\nlonger #1\nlonger #1"])
    )
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, text_stats, strict=True)) == pytest.approx(
        {
            "lower_share": 17 / 32,
            "upper_share": 3 / 32,
            "digit_share": 2 / 32,
            "sentence_end_share": 1 / 32,
            "exclamation_share": 0,
            "pause_share": 0,
            "symbol_share": 2 / 32,
            "space_share": 5 / 32,
            "line_end_share": 2 / 32,
            "log_words": np.log(9),
            "log_word_length": np.log1p(22 / 8),
            "short_word_share": 6 / 8,
            "repeated_word_share": 5 / 8,
            "top_word_share": 3 / 8,
            "stutter_share": 3 / 8,
            "repeated_trigram_share": 1 / 8,
            "repeated_line_share": 1 / 3,
            "unfinished_line_share": 2 / 3,
        }
    )


def test_statistics_ignore_trailing_whitespace_and_treat_question_marks_and_quotes_as_terminal():
    lines = ["One line.", "Is it?", "", "“It is!”", "not this one"]
    base, *others = document_statistics(
        pa.array([eol.join(lines) + eol for eol in ("\n", " \n", "\r\n", "\t\r\n")])
    )
    assert all((other == base).all() for other in others)
    assert base[STATISTICS.index("unfinished_line_share")] == 1 / 4


def test_fit_matches_closed_form_ridge_and_leave_one_out_calibration(spark):
    texts = [
        prose(seed, 20 + seed).upper() if seed % 3 == 0 else prose(seed, 20 + seed)
        for seed in range(40)
    ]
    labels = np.array([seed % 3 > 0 and seed % 7 > 0 for seed in range(40)], int)
    labels_df = spark.createDataFrame(
        enumerate(labels.tolist()), "doc_id long, quality int"
    )
    model = fit_quality_model(
        documents(spark, texts), labels_df, features=32, ridge=0.1
    )
    features = model.features(document_statistics(pa.array(texts)))
    targets = labels - labels.mean()

    def solve_ridge(rows: np.ndarray) -> np.ndarray:
        return (
            np.linalg.pinv(features[rows].T @ features[rows] + 0.1 * np.eye(32))
            @ features[rows].T
            @ targets[rows]
        )

    assert model.weights == pytest.approx(solve_ridge(np.arange(40)))
    bins = np.rint(
        [
            (labels.mean() + features[i] @ solve_ridge(np.arange(40) != i)) / 0.002
            for i in range(40)
        ]
    )
    curve = fit_isotonic_curve(
        [
            (0.002 * b, (bins == b).sum(), labels[bins == b].sum())
            for b in np.unique(bins)
        ]
    )
    assert np.array(model.curve) == pytest.approx(np.array(curve))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_violators():
    scores, probabilities = fit_isotonic_curve(
        [(0.0, 2, 0), (0.2, 1, 1), (0.4, 3, 0), (0.9, 2, 2)]
    )
    assert (scores.tolist(), probabilities.tolist()) == (
        [0.0, 0.2, 0.4, 0.9],
        [0, 0.25, 0.25, 1],
    )


def test_held_out_accuracy(spark, medium):
    rows = {
        row["doc_id"]: row
        for row in queries.quality_scores(spark, medium).toArrow().to_pylist()
    }
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in rows.items())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows.values()
    )
    labels = [
        label for label in read_rows(medium, "labels") if is_held_out(label["doc_id"])
    ]
    assert (
        np.mean(
            [rows[label["doc_id"]]["predicted"] == label["quality"] for label in labels]
        )
        >= 0.97
    )


def test_scores_are_independent_of_held_out_labels_and_query_plan(
    spark, small, tmp_path, configure
):
    expected = column(queries.quality_scores(spark, small), "score")
    flipped = [
        (row["doc_id"], row["quality"] ^ is_held_out(row["doc_id"]))
        for row in read_rows(small, "labels")
    ]
    texts = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    scored_df = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=texts, labels=flipped * 2)
    )
    assert column(scored_df, "score") == pytest.approx(expected, abs=1e-6)


def test_drops_noisy_documents_regardless_of_noise_position(spark):
    def make_noisy_text(seed: int, num_words: int) -> str:
        return prose(seed, num_words).replace(
            " ", "### "
        )  # deliberately corrupted text

    texts = [
        (prose if seed % 3 else make_noisy_text)(seed, 20 + 5 * seed)
        for seed in range(90)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(90)] + [
        (None, 0),
        (1, None),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, texts),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )
    test_df = documents(
        spark,
        [
            prose(100, 80),
            prose(101, 200_000),
            make_noisy_text(102, 80),
            prose(103, 50) + make_noisy_text(104, 900),
        ],
    )
    assert column(drop_low_quality(test_df, model), "doc_id") == [0, 1]
    null_score, empty_score = column(
        score_quality(documents(spark, [None, ""]), model), "score"
    )
    assert 0 <= null_score == empty_score <= 1


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 1), ([(0, 1), (1, 1)], 1), ([(0, 0)], 0), ([(0, 0), (0, 1)], 0.5)],
)
def test_uninformative_labels_produce_constant_scores(spark, marks, score):
    docs = documents(spark, ["One text.", "another one", None])
    model = fit_quality_model(
        docs, spark.createDataFrame(marks, "doc_id long, quality int")
    )
    assert column(score_quality(docs, model), "score") == [score] * 3
