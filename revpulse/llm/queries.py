"""Jobs that run each corpus operator, with its production settings, on its full input table in a folder.

The jobs report digests in place of large outputs, so that two runs can be compared cheaply. Call the operators
directly for texts, spans and token ids.
"""

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from revpulse.llm import bpe, word_bpe
from revpulse.llm.batches import map_chained, map_values
from revpulse.llm.decontamination import find_leaks
from revpulse.llm.filter_audit import audit_filters
from revpulse.llm.language import fit_language_model, identify_languages
from revpulse.llm.lexical_search import rank_documents
from revpulse.llm.license_scan import scan_licenses
from revpulse.llm.main_text import extract_main_text
from revpulse.llm.neighbours import SHARD_ROWS, build_index, search_index
from revpulse.llm.quality import QualityModel, fit_quality_model, score_quality
from revpulse.llm.ragged import as_lists
from revpulse.llm.repeats import remove_repeats
from revpulse.llm.secret_scan import PATTERNS, find_secrets
from revpulse.llm.simhash import near_duplicate_groups
from revpulse.llm.tables import CorpusTables

# Vectors whose id is a multiple of this are used as queries in the nearest-neighbour search.
QUERY_SAMPLE_INTERVAL = 100

_DIGEST_SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and best match (smallest item id on ties)."""
    tables = CorpusTables(spark, folder)
    ranked = transform(
        "leaks",
        lambda leak: struct(leak["lcs_ratio"], -leak["item_id"], leak.alias("leak")),
    )
    best_match = array_max(ranked)["leak"]
    return find_leaks(tables["documents"], tables["benchmark"]).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "cosine", "lcs_ratio", "answered")
        ),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those spans, and all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    known_kinds = [pattern.kind for pattern in PATTERNS]
    return find_secrets(
        CorpusTables(spark, folder)["documents"], whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        (size("secrets") - size(filter_by_kind(*known_kinds)))
        .cast("long")
        .alias("n_entropy"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    digests = map_values(
        bpe.round_trip("text", bpe.Tokenizer.load()),
        partial(_compute_digests, _encode_little_endian),
        _DIGEST_SCHEMA,
    )
    return (
        CorpusTables(spark, folder)["documents"]
        .select("doc_id", digests.alias("of"))
        .select("doc_id", "of.*")
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each web page's main text and its length in characters."""
    articles = extract_main_text(CorpusTables(spark, folder)["pages"])
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out from training."""
    docs = CorpusTables(spark, folder)["documents"].withColumn(
        "held_out", _fold_id(5) == 0
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, *, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector, excluding the vector itself."""
    vectors = CorpusTables(spark, folder)["embeddings"]
    return search_index(
        build_index(vectors, shard_rows=shard_rows),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licences, their strictest category, and the matched sentence ids."""
    return scan_licenses(CorpusTables(spark, folder)["documents"]).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "category",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability and predicted label. A quarter of the labels are held out."""
    tables = CorpusTables(spark, folder)
    scored = score_quality(
        tables["documents"],
        fit_corpus_quality_model(tables["documents"], tables["labels"]),
    )
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of its deduplicated text."""
    return remove_repeats(CorpusTables(spark, folder)["documents"]).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(CorpusTables(spark, folder)["documents"])
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def word_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's end-of-word BPE token count and digests of its token ids and decoded text."""
    round_trips = word_bpe.round_trip("text", word_bpe.WordTokenizer.load())
    digests = map_chained(
        round_trips, partial(_compute_digests, _encode_decimal), _DIGEST_SCHEMA
    )
    return (
        CorpusTables(spark, folder)["documents"]
        .select("doc_id", digests.alias("of"))
        .select("doc_id", "of.*")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per source, what each of the five document filters removes at each step of every filter ordering."""
    tables = CorpusTables(spark, folder)
    return audit_filters(tables["documents"], tables["labels"])


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty documents for each benchmark item, ranked by BM25."""
    tables = CorpusTables(spark, folder)
    return rank_documents(tables["documents"], tables["benchmark"])


JOBS = (
    benchmark_contamination,
    secret_findings,
    token_round_trip,
    page_articles,
    document_languages,
    nearest_embeddings,
    document_licenses,
    quality_scores,
    repeated_passages,
    near_duplicates,
    word_token_round_trip,
    filter_interactions,
    benchmark_search,
)


def fit_corpus_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on the labels that are not held out."""
    return fit_quality_model(docs, labels.filter(~_is_quality_holdout()))


def _is_quality_holdout() -> Column:
    return _fold_id(4) == 2


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _encode_little_endian(ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [
            np.asarray(row, "<u4").tobytes()
            for row in ids.to_numpy(zero_copy_only=False)
        ],
        pa.binary(),
    )


def _encode_decimal(ids: pa.ListArray) -> pa.Array:
    return pc.binary_join(
        as_lists(ids.flatten().cast(pa.string()), ids.value_lengths().to_numpy()), " "
    )


def _compute_digests(
    spelled: Callable[[pa.ListArray], pa.Array], round_trips: pa.StructArray
) -> pa.StructArray:
    ids, decoded = round_trips.flatten()
    columns = [
        ids.value_lengths().cast(pa.int64()),
        _sha256(spelled(ids)),
        _sha256(decoded),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
    )


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts], pa.string()
    )
