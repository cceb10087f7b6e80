"""Test the corpus pipeline with injected cases. The credential and noisy documents are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from revpulse.llm.bpe import Tokenizer
from revpulse.llm.tables import CorpusTables
from revpulse.sources.releases import get_current_release
from revpulse.sources.stored import read_stored
from tests.llm.corpus import column, documents, prose, write_corpus

CLEAN_DOCS = {doc_id: prose(doc_id, 60 + 9 * doc_id) for doc_id in range(50)} | {
    50: prose(50, 100_000)
}
NOISY_DOCS = {
    doc_id: prose(doc_id, doc_id).upper().replace(" ", "!! ")
    for doc_id in range(100, 130)
}
BENCHMARK_ITEM = prose(999, 30)
INJECTED_DOCS = {
    200: CLEAN_DOCS[3],
    201: CLEAN_DOCS[50] + " Bababa.",
    202: f"{prose(202, 90)} {BENCHMARK_ITEM} {prose(203, 90)}",
    203: f"{prose(204, 150)} password: hunter2hunter2 {prose(205, 150)}",
}


def make_document_rows(texts: dict) -> list[tuple]:
    return [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()]


def test_each_stage_removes_only_its_target_cases_after_restart(
    spark, tmp_path, output, stop_before_publishing
):
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | NOISY_DOCS]
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(CLEAN_DOCS | NOISY_DOCS | INJECTED_DOCS),
        labels=labels,
        benchmark=[(0, BENCHMARK_ITEM)],
    )
    stop_before_publishing(skip=3)
    with pytest.raises(RuntimeError, match="simulated crash"):
        corpus_pipeline.run(spark, corpus_dir, output=output)
    tokens_df = corpus_pipeline.run(spark, corpus_dir, output=output)
    assert [
        get_current_release(spark, f"{output}/{name}").number
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ] == [1, 1, 1, 2, 1]

    stage_dfs = [
        read_stored(spark, f"{output}/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    assert all(df.schema == CorpusTables.schemas["documents"] for df in stage_dfs[:-1])
    remaining_injected_ids = [[200, 201, 202, 203], [202, 203], [203], [203], [203]]
    assert [column(df, "doc_id") for df in stage_dfs] == [
        [*CLEAN_DOCS, *doc_ids] for doc_ids in remaining_injected_ids
    ]

    expected_texts = [
        *CLEAN_DOCS.values(),
        INJECTED_DOCS[203].replace("hunter2hunter2", "[SECRET]"),
    ]
    token_ids = column(tokens_df, "token_ids")
    assert Tokenizer.load().decode(pa.array(token_ids)).to_pylist() == [
        text.encode() for text in expected_texts
    ]
    assert column(tokens_df, "n_chars") == list(map(len, expected_texts))
    assert column(tokens_df, "n_tokens") == list(map(len, token_ids))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_null_empty_and_duplicate_rows_with_extra_columns(
    spark, tmp_path, name, stage
):
    rows = [
        *make_document_rows({1: CLEAN_DOCS[1]}) * 2,
        (2, ""),
        (3, None),
        (None, CLEAN_DOCS[2]),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(1, 1), (None, None)],
        benchmark=[(None, None)],
    )
    extra_cols = dict.fromkeys(
        ["score", "row", "turn", "fingerprint", "component_id", "leaks", "secrets"],
        "mine",
    )
    docs = CorpusTables(spark, corpus_dir)["documents"].withColumns(
        {key: lit(value) for key, value in extra_cols.items()}
    )
    result_df = stage(spark, docs, corpus_dir)
    result_rows = result_df.toArrow().sort_by("doc_id").to_pylist()
    assert [row["doc_id"] for row in result_rows] == (
        [1, 2, None] if name == "simhash_near_dedup" else [1, 1, 2, 3, None]
    )
    assert all(extra_cols.items() <= row.items() for row in result_rows)
    assert result_df.columns == docs.columns or name == "byte_level_bpe"


def test_masking_works_without_n_chars_and_preserves_code_identifiers(spark):
    docs = documents(
        spark, ["Call convertUtf8ToBase64String with password: hunter2hunter2"]
    )
    masked_df = corpus_pipeline.mask_credentials(spark, docs, "")
    assert masked_df.collect() == [
        (0, "Call convertUtf8ToBase64String with password: [SECRET]")
    ]


def test_tokenize_overwrites_existing_token_columns(spark):
    docs = documents(spark, ["a"]).withColumns(
        dict.fromkeys(["token_ids", "n_tokens"], lit("mine"))
    )
    assert corpus_pipeline.tokenize(spark, docs, "").collect() == [(0, [64], 1)]
