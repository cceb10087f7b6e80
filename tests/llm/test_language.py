"""Test language identification for held-out accuracy and consistency with the kernel definition."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from revpulse.llm import queries
from revpulse.llm.language import (
    LanguageModel,
    fit_language_model,
    ngram_presence,
    identify_languages,
)
from tests.llm.corpus import column, documents, read_rows, write_corpus

EXAMPLES = [
    ("en", "the weather is nice and the children are playing in the garden"),
    ("en", "which of these things would you rather have with your tea"),
    ("de", "das Wetter ist schön und die Kinder spielen draußen im Garten"),
    ("de", "welche dieser Sachen möchtest du lieber zu deinem Tee haben"),
    ("ru", "погода хорошая и дети играют в саду"),
    (None, "a text without a label"),
    ("xx", None),
    ("xx", "1234 !!"),
]


def test_held_out_accuracy(spark, medium):
    rows = (
        queries.document_languages(spark, medium)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    pairs = list(zip(read_rows(medium, "documents"), rows, strict=True))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                document["lang"] == row["lang_pred"]
                for document, row in pairs
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, small, tmp_path):
    held_out = column(queries.document_languages(spark, small), "held_out")
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_rows(small, "documents")
    ]
    relabelled = [
        (doc_id, text, "zz" if is_held_out else lang)
        for (doc_id, text, lang), is_held_out in zip(rows, held_out)
    ]
    predictions_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=relabelled)
    )
    assert "zz" not in column(predictions_df, "lang_pred")


def test_presence_vector_dot_product_counts_shared_ngrams():
    def extract_ngrams(text: str) -> set[str]:
        padded = f"  {text}  "
        return {
            padded[i : i + n].lstrip()
            for n in (1, 2, 3)
            for i in range(len(padded) - n + 1)
        } - {""}

    texts = ["banana", "bandana", "cab"]
    presence = ngram_presence(
        pa.array([text.upper() for text in texts]), max_n=3
    ).astype(int)
    assert (presence @ presence.T).tolist() == [
        [len(extract_ngrams(a) & extract_ngrams(b)) for b in texts] for a in texts
    ]


def test_fit_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark,
):
    def to_unit_vectors(texts: list[str]) -> np.ndarray:
        presence = ngram_presence(pa.array(texts), max_n=4)
        return presence / np.sqrt(presence.sum(axis=1, keepdims=True))

    languages, texts = zip(*EXAMPLES[:5])
    model = fit_language_model(
        spark.createDataFrame(EXAMPLES, "lang string, text string"), ridge=0.1
    )
    x_train = to_unit_vectors(texts)
    x_test = to_unit_vectors(["the garden", "das Wetter", "дети"])
    targets = np.array(languages)[:, None] == np.array(model.languages)
    expected = (
        x_test
        @ x_train.T
        @ np.linalg.pinv(x_train @ x_train.T + 0.1 * np.eye(5))
        @ targets
    )
    assert np.allclose(x_test @ model.weights, expected, atol=1e-5)


def test_breaks_language_ties_alphabetically():
    text = pa.array(["either"])
    uniform_model = LanguageModel(
        ("de", "en"), np.ones((ngram_presence(text, 4).shape[1], 2), np.float32), 4
    )
    assert uniform_model.predict(text).to_pylist() == [
        {"lang_pred": "de", "score": 0.5}
    ]


def test_handles_unseen_long_and_non_alphabetic_texts(spark):
    model = fit_language_model(
        spark.createDataFrame(EXAMPLES * 2, "lang string, text string")
    )
    digit_prefixed_text = "0123456789 " * 100_000 + "die Kinder möchten spielen"
    texts = [
        "THE CHILDREN WOULD RATHER PLAY",
        digit_prefixed_text,
        "дети в саду",
        "12 + 34 = 46 ²",
        "",
        None,
    ]
    predictions_df = identify_languages(documents(spark, texts), model)
    assert model.languages == ("de", "en", "ru")
    assert column(predictions_df, "lang_pred") == [
        "en",
        "de",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert column(predictions_df, "score")[3:] == [0, 0, 0]


def test_predicts_undetermined_without_training_examples(spark):
    docs = documents(spark, ["some words"])
    model = fit_language_model(docs.withColumn("lang", lit(None)))
    assert column(identify_languages(docs, model), "lang_pred") == ["und"]
