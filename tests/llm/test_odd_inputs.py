"""Edge case tests for every operator and job: empty tables, duplicate rows, nulls and column name conflicts."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit

from revpulse.llm import queries
from revpulse.llm.__main__ import main
from revpulse.llm.bpe import Tokenizer, encode_texts
from revpulse.llm.decontamination import find_leaks
from revpulse.llm.filter_audit import measure_texts
from revpulse.llm.language import fit_language_model, identify_languages
from revpulse.llm.license_scan import scan_licenses
from revpulse.llm.main_text import extract_main_text
from revpulse.llm.neighbours import build_index, search_index
from revpulse.llm.quality import fit_quality_model, score_quality
from revpulse.llm.repeats import remove_repeats
from revpulse.llm.secret_scan import find_secrets, mask_secrets
from revpulse.llm.simhash import near_duplicate_groups
from revpulse.llm.word_bpe import WordTokenizer, decode_words, encode_words
from tests.comparison import get_physical_plan
from tests.llm.corpus import documents, prose, write_corpus

COLUMNS = {
    queries.benchmark_contamination: "doc_id contaminated n_items item_id cosine lcs_ratio answered",
    queries.secret_findings: "doc_id n_assign n_access n_hex base_sha256 spans n_entropy",
    queries.token_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.page_articles: "page_id url text n_chars",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.nearest_embeddings: "query_id rank vec_id score",
    queries.document_licenses: "doc_id n_licenses licenses category sentence_ids",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.near_duplicates: "doc_id fingerprint component_id",
    queries.word_token_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.filter_interactions: (
        "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley"
    ),
    queries.benchmark_search: "item_id rank doc_id score",
}

# Operators, keyed by their space-separated output columns.
OPERATORS = {
    "leaks": lambda docs: find_leaks(docs, docs.withColumn("item_id", col("doc_id"))),
    "secrets": find_secrets,
    "token_ids": lambda docs: encode_texts(docs, Tokenizer.load()),
    "text": lambda docs: extract_main_text(docs, html_col="text"),
    "lang_pred score": lambda docs: identify_languages(
        docs, fit_language_model(docs, label_col="doc_id")
    ),
    "sentence_ids licenses category": scan_licenses,
    "score predicted": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs.withColumn("quality", lit(1)))
    ),
    "n_bytes removed kept": remove_repeats,
    "fingerprint component_id": near_duplicate_groups,
    "token_ids decoded": lambda docs: decode_words(
        encode_words(docs, WordTokenizer.load()), WordTokenizer.load()
    ),
    "n_words n_distinct_words n_capitals n_code_points n_symbols": measure_texts,
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = {
    *" ".join(OPERATORS).split(),
    *"id key node root rank data side lang label lot vector shard block".split(),
}


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in sorted(CONFLICTING_COLUMNS - {"text"})}
    )


@pytest.mark.parametrize("job", queries.JOBS, ids=lambda job: job.__name__)
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path))
    assert (result_df.columns, result_df.collect()) == (COLUMNS[job].split(), [])


@pytest.mark.parametrize("outputs", OPERATORS)
def test_preserves_duplicate_and_null_rows_and_overwrites_conflicting_columns(
    spark, outputs
):
    docs = with_conflicting_columns(
        documents(spark, [prose(0, 40), prose(0, 40), "", None], ids=[1, 1, 2, None])
    )
    docs = docs.withColumn(
        "text", expr("if(text = '', string(x'41ff'), text)")
    )  # deliberately invalid UTF-8
    result = (
        OPERATORS[outputs](docs)
        .withColumn("text", lit(None))
        .toArrow()
        .sort_by("doc_id")
    )
    first_row, duplicate_row, _, null_row = result.to_pylist()
    assert len(set(result.column_names)) == len(result.column_names)
    assert first_row == duplicate_row
    assert null_row["doc_id"] is None
    written_columns = {name for name, value in first_row.items() if value != "mine"}
    assert written_columns | {"text"} == {"doc_id", "text", *outputs.split()}


def test_neighbour_search_ignores_conflicting_columns(spark):
    base_df = spark.createDataFrame(
        [(1, [1.0]), (2, [4.0])], "vec_id long, embedding array<float>"
    )
    vectors = with_conflicting_columns(base_df)
    assert sorted(search_index(build_index(vectors), vectors).collect()) == [
        (1, 1, 2, 3.0),
        (2, 1, 1, 3.0),
    ]


@pytest.mark.parametrize("operator", [find_secrets, mask_secrets, scan_licenses])
def test_scans_use_no_shuffles_or_python_udfs(spark, small, operator):
    plan = get_physical_plan(operator(spark.read.parquet(f"{small}/documents.parquet")))
    assert not re.findall("Exchange|Python|Arrow|Pandas", plan)


def test_texts_are_encoded_once_when_token_ids_are_reused(spark, small):
    assert (
        get_physical_plan(queries.token_round_trip(spark, small)).count(
            "(coalesce(text"
        )
        == 1
    )


def test_cli_writes_result_for_page_with_null_html(spark, tmp_path, output):
    main(["page_articles", write_corpus(tmp_path, pages=[(1, None, None)]), output])
    assert spark.read.parquet(output).collect() == [(1, None, "", 0)]
