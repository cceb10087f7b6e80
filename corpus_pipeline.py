"""Turn raw documents into training tokens: quality filtering, near-deduplication, decontamination, masking and BPE.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. All stages except the
last preserve their input columns, including extra columns with any name. Texts are never truncated, and empty input
produces empty output. Duplicate rows are treated identically, except that near-deduplication keeps only one.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from revpulse.functions.basics import fill_null
from revpulse.llm.bpe import Tokenizer, encode_texts
from revpulse.llm.decontamination import drop_contaminated
from revpulse.llm.quality import drop_low_quality
from revpulse.llm.queries import fit_corpus_quality_model
from revpulse.llm.secret_scan import mask_secrets
from revpulse.llm.simhash import drop_near_duplicates
from revpulse.llm.tables import CorpusTables
from revpulse.session import get_session
from revpulse.sources.scratch import resolve_output_folder
from revpulse.sources.stored import StoredTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labeled documents and drop low-quality documents.

    Null text is scored as an empty string. If no documents have labels, nothing is dropped.
    """
    return drop_low_quality(
        docs, fit_corpus_quality_model(docs, CorpusTables(spark, sf_dir)["labels"])
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Documents with a null ID are always kept. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, CorpusTables(spark, sf_dir)["benchmark"])


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and adjust ``n_chars`` if the column exists. Rows without secrets are unchanged."""
    if "n_chars" not in docs.columns:
        return mask_secrets(docs)
    text_length = fill_null(length("text"), 0)
    masked_df = mask_secrets(docs.withColumn("n_chars", col("n_chars") - text_length))
    return masked_df.withColumn("n_chars", col("n_chars") + text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count ``n_tokens``. Null text produces no tokens.

    Existing columns with either name are overwritten.
    """
    return (
        encode_texts(docs, Tokenizer.load())
        .withColumn("n_tokens", size("token_ids").cast("long"))
        .drop("text")
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_credentials),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the tokenized documents.

    Each stage writes Parquet to ``<output>/<stage>``, by default under the cluster's shared directory, and the next
    stage reads it back. Losing an executor therefore recomputes at most part of one stage, and restarting an
    interrupted run with the same ``output`` skips completed stages.
    """
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = CorpusTables(spark, sf_dir)["documents"]
    for name, stage in PIPELINE_STAGES:
        stage_table = StoredTable(spark, f"{output_dir}/{name}")
        if not stage_table.exists():
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of corpus tables into training tokens."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage: a new one, or that of a stopped run",
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.tables, output=arguments.output)
