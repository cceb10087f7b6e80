"""Create or replace persistent tables in the session catalog so that they can be queried by name.

Overwriting a table drops it before the new rows are written. This module instead writes each table to a new folder
under a staging name and swaps the tables in only after all writes succeed. The tables are external, so no step
deletes data files and in-flight queries on the previous version can finish.
"""

import json
import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revpulse.errors import ConfigurationError
from revpulse.sources import files
from revpulse.sources.formats import run_writes_concurrently
from revpulse.sources.sizes import get_shuffle_partitions

# Metadata that must match before one table can be repointed to another table's files.
_LAYOUT_FIELDS = (
    "provider",
    "columns",
    "partition_columns",
    "num_buckets",
    "bucket_columns",
    "sort_columns",
)


@dataclass(frozen=True)
class TableSpec:
    """A catalog table to write. With ``bucket_by``, joins on that column can avoid shuffling the table.

    ``buckets`` defaults to the number of shuffle partitions. Do not bucket by a skewed column.
    """

    name: str
    rows: DataFrame
    bucket_by: str | None = None
    buckets: int | None = None


def quoted_part(name: str) -> str:
    """Quote a single SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated SQL identifier."""
    return ".".join(map(quoted_part, name.split(".")))


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    location_clause = (
        f" LOCATION {_text(files.qualify_path(spark, location))}" if location else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}{location_clause}"
    )


def replace_tables(tables: Sequence[TableSpec], location: str | None = None) -> None:
    """Create or replace the tables, rolling all of them back if any write or swap fails.

    Files are written under ``location``, which defaults to each table's database location. A table with unchanged
    schema and bucketing is replaced in one catalog operation; otherwise it is briefly unavailable between two
    renames. Views and managed tables are rejected, since replacing a managed table would delete its files.
    """
    spark = tables[0].rows.sparkSession
    run_id = uuid.uuid4().hex
    existing_metadata = {
        table.name: _describe_table(spark, table.name) for table in tables
    }
    for name, metadata in existing_metadata.items():
        if metadata and metadata["type"] != "EXTERNAL":
            raise ConfigurationError(
                f"{name} exists and is not an external table; drop it or choose another name"
            )
    try:
        run_writes_concurrently(
            spark,
            [
                partial(_write, table, f"{table.name}_{run_id}", location)
                for table in tables
            ],
        )
        with ExitStack() as undo:
            for name, metadata in existing_metadata.items():
                _switch(spark, name, metadata, f"{name}_{run_id}", undo)
            undo.pop_all()
        for name in existing_metadata:
            spark.sql(
                f"DROP TABLE IF EXISTS {quote_identifier(f'{name}_{run_id}_replaced')}"
            )
    finally:
        for name in existing_metadata:
            spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(f'{name}_{run_id}')}")


def _write(table: TableSpec, passing_name: str, location: str | None) -> None:
    spark = table.rows.sparkSession
    writer = table.rows.write
    database, _, table_name = passing_name.rpartition(".")
    location = (
        location
        or spark.catalog.getDatabase(
            quote_identifier(database or spark.catalog.currentDatabase())
        ).locationUri
    )
    if table.bucket_by:
        num_buckets = table.buckets or get_shuffle_partitions(spark)
        # Repartition to one task per bucket; otherwise every task would write a file for every bucket.
        repartitioned_df = table.rows.repartition(num_buckets, table.bucket_by)
        writer = repartitioned_df.write.bucketBy(num_buckets, table.bucket_by).sortBy(
            table.bucket_by
        )
    writer.saveAsTable(
        quote_identifier(passing_name),
        "parquet",
        path=files.qualify_path(spark, f"{location}/{table_name}"),
    )


def _switch(
    spark: SparkSession,
    name: str,
    earlier: dict | None,
    passing_name: str,
    undo: ExitStack,
) -> None:
    """Swap in the staging table ``passing_name`` as ``name`` and register rollback callbacks on ``undo``."""

    def rename_table(old_name: str, new_name: str) -> None:
        spark.sql(
            f"ALTER TABLE {quote_identifier(old_name)} RENAME TO {quote_identifier(new_name)}"
        )

    def set_location(metadata: dict) -> None:
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} SET LOCATION {_text(metadata['location'])}"
        )
        spark.catalog.refreshTable(quote_identifier(name))

    staging_metadata = _describe_table(spark, passing_name)
    if earlier and all(
        earlier.get(field) == staging_metadata.get(field) for field in _LAYOUT_FIELDS
    ):
        undo.callback(set_location, earlier)
        set_location(staging_metadata)
        return
    if earlier:
        rename_table(name, f"{passing_name}_replaced")
        undo.callback(rename_table, f"{passing_name}_replaced", name)
    rename_table(passing_name, name)
    undo.callback(rename_table, name, passing_name)


def _describe_table(spark: SparkSession, name: str) -> dict | None:
    if not spark.catalog.tableExists(quote_identifier(name)):
        return None
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(name)} AS JSON").first()[
            0
        ]
    )


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
