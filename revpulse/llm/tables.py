"""Corpus tables, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql.types import ArrayType, FloatType, StructType

from revpulse.sources.tables import ParquetTables


class CorpusTables(ParquetTables):
    """Parquet tables for documents, labels, benchmark items, web pages and embeddings, accessed by name."""

    schemas = {
        "documents": StructType()
        .add("doc_id", "long")
        .add("text", "string")
        .add("lang", "string")
        .add("source", "string")
        .add("n_chars", "long"),
        "labels": StructType()
        .add("doc_id", "long")
        .add("quality", "integer")
        .add("toxic", "integer"),
        "benchmark": StructType().add("item_id", "long").add("text", "string"),
        "pages": StructType()
        .add("page_id", "long")
        .add("url", "string")
        .add("html", "string"),
        "embeddings": StructType()
        .add("vec_id", "long")
        .add("embedding", ArrayType(FloatType())),
    }
