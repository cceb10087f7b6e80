"""Ingestion and export jobs: CSV loads, CSV exports and the contract change feed."""

import logging
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    convert_timezone,
    count_if,
    greatest,
    isnotnull,
    length,
    lit,
    localtimestamp,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, StringType, StructType

from revpulse.errors import MissingInputError
from revpulse.functions.basics import case_when, map_lookup, fill_null
from revpulse.operators.changes import ledger_updates, opening_ledger, standing
from revpulse.operators.history import find_new_records
from revpulse.operators.profiles import column_profiles
from revpulse.sources import files
from revpulse.sources.csv_records import (
    ORIGIN,
    REASONS,
    is_record,
    last_per_key,
    parse_every_line,
    rejected,
    stage_records,
)
from revpulse.sources.formats import read_files
from revpulse.sources.releases import get_current_release, new_release, publish
from revpulse.sources.schemas import CONTRACT_COLUMNS, CSV_SCHEMAS, LOG_COLUMNS
from revpulse.sources.scratch import materialize, resolve_output_folder
from revpulse.sources.stored import StoredTable, write_stored
from revpulse.sources.tables import FrameTables, Source, resolve_tables

# Partitions that a load writes in addition to the dataset partitions. Headers and blank lines are skipped.
_REJECTED = "rejected_lines"
_SKIPPED = "skipped_lines"

log = logging.getLogger(__name__)


def load_csv_exports(
    spark: SparkSession,
    source: Source,
    *,
    require_all: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load raw CSV lines into five typed tables, and quarantine invalid lines with their rejection reason.

    Lines are parsed in a single pass and written to ``table=<name>`` partitions, which replace the previous load
    atomically; use :func:`read_load` to read them. A dataset with no files is logged by name, or fails the load if
    ``require_all`` is set. Returns one row per file with its line counts by outcome and control totals of the
    stored records.
    """
    is_invalid = col("reason").isNotNull()
    target_table = case_when(
        [(~is_record(), _SKIPPED), (is_invalid, _REJECTED)], col("dataset")
    )
    lines_df = parse_every_line(
        resolve_tables(spark, source)["csv_lines"], *CSV_SCHEMAS
    ).drop("line_id")
    lines_df = lines_df.withColumns(
        {"table": target_table, "line_text": when(is_invalid, col("line_text"))}
    )
    with new_release(
        spark, resolve_output_folder(spark, output, "csv-load")
    ) as release:
        lines_df.write.partitionBy("table").parquet(release.folder)
        release.notes["schema"] = lines_df.schema.jsonValue()
        stored_df = read_files(spark, release.folder, lines_df.schema)
        _report_missing_datasets(
            stored_df, files.list_names(spark, release.folder), require_all
        )
    return stored_df.groupBy("dataset", "file_name").agg(*_control_totals())


def read_load(spark: SparkSession, path: str) -> FrameTables:
    """Read the five tables and ``rejected_lines`` last published by :func:`load_csv_exports` as a job source."""
    release = get_current_release(spark, path)
    lines_df = read_files(
        spark, release.folder, StructType.fromJson(release.notes["schema"])
    )
    tables = {
        name: lines_df.filter(col("table") == name).select(*schema.names)
        for name, schema in CSV_SCHEMAS.items()
    }
    return FrameTables(
        spark,
        **tables,
        rejected_lines=rejected(lines_df.filter(col("table") == _REJECTED)),
    )


def export_source_csv(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Export the five source tables as CSV with headers, and profile each column of the written files.

    Compare the profile with the source's to verify that the export is complete. The export is lossless except that
    CSV cannot distinguish empty strings from nulls. The five folders replace the previous export atomically.
    """
    tables = resolve_tables(spark, source)
    tables.require(*CSV_SCHEMAS)
    exports = {
        name: tables[name].select(*schema.names) for name, schema in CSV_SCHEMAS.items()
    }
    published = publish(
        spark, resolve_output_folder(spark, output, "csv-export"), exports, "csv"
    )
    return column_profiles(published)


def append_usage_exports(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Append newly exported usage files to the stored usage table, and return the appended logs.

    The first run initializes ``<output>/usage`` from the source table. Log ids that are already stored are
    skipped, so reruns are idempotent. Each delivery is deduplicated by log id, keeping the last line.
    ``reported_at`` is set to the load time. Invalid lines are written to ``<output>/rejected_lines``.
    """
    tables = resolve_tables(spark, source)
    folder = resolve_output_folder(spark, output, "usage-load")
    records = stage_records(tables["csv_lines"], "daily_usage_logs")
    usage_table = StoredTable(spark, f"{folder}/usage")
    if not usage_table.exists():
        usage_table.replace(tables.usage)
    write_stored(rejected(records), f"{folder}/rejected_lines")
    return append_new_logs(usage_table, records)


def append_new_logs(usage_table: StoredTable, records: DataFrame) -> DataFrame:
    """Append parsed usage records whose log id is not yet stored, and return them with their lineage columns."""
    incoming_df = materialize(last_per_key(records, "daily_usage_logs"))
    new_df = materialize(
        find_new_records(incoming_df, usage_table.read(), "log_id").select(
            *LOG_COLUMNS, *ORIGIN
        )
    )
    now_utc = convert_timezone(None, lit("UTC"), localtimestamp())
    if not new_df.isEmpty():
        usage_table.append(new_df.select(*LOG_COLUMNS, now_utc.alias("reported_at")))
    return new_df


def merge_contract_changes(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge renewals, expansions, corrections and cancellations into the stored contract table.

    The first run initializes the table from the source. A contract is upserted only if a change is newer than
    its last applied change, so the feed may be replayed, split into batches or delivered out of order. Returns
    the contracts that are not cancelled, each marked as kept, updated or inserted.
    """
    tables = resolve_tables(spark, source)
    ledger = StoredTable(
        spark, resolve_output_folder(spark, output, "contracts"), key=["contract_id"]
    )
    if not ledger.exists():
        ledger.replace(opening_ledger(tables.contracts))
    ledger.upsert(
        ledger_updates(ledger.read(), tables["contract_changes"]).drop("replaced")
    )
    outcome = case_when(
        [(col("change_id").isNull(), "kept"), (col("original"), "updated")], "inserted"
    )
    return standing(ledger.read()).select(
        *CONTRACT_COLUMNS,
        outcome.alias("outcome"),
        col("change_id").alias("last_change_id"),
    )


def _report_missing_datasets(
    stored_df: DataFrame, partition_dirs: list[str], require_all: bool
) -> None:
    empty_datasets = (
        name for name in CSV_SCHEMAS if f"table={name}" not in partition_dirs
    )
    missing = ", ".join(
        name
        for name in empty_datasets
        if stored_df.filter(col("dataset") == name).isEmpty()
    )
    if missing and require_all:
        raise MissingInputError(f"no CSV file was delivered for: {missing}")
    if missing:
        log.warning("no CSV file was delivered for: %s", missing)


def _control_totals() -> list[Column]:
    """Return the per-file reconciliation aggregates, which rely on other datasets' columns being null in each row."""
    column_types = {
        field.name: field.dataType
        for schema in CSV_SCHEMAS.values()
        for field in schema
    }
    is_loaded = col("table").isin(*CSV_SCHEMAS)
    is_rejected = col("table") == _REJECTED

    def get_columns_of_type(data_type: DataType) -> list[str]:
        return [name for name in column_types if column_types[name] == data_type]

    field_count = map_lookup(
        "dataset", {name: len(schema) for name, schema in CSV_SCHEMAS.items()}
    )
    row_metrics = {
        "null_fields": field_count
        - reduce(add, (isnotnull(name).cast("int") for name in column_types)),
        "text_chars": length(concat_ws("", *get_columns_of_type(StringType()))),
        "amount": coalesce(*get_columns_of_type(DoubleType())),
    }
    return [
        count_if(is_loaded).alias("loaded"),
        *(
            count_if(is_rejected & (col("reason") == reason)).alias(reason)
            for reason in REASONS
        ),
        *(
            fill_null(F.sum(when(is_loaded, metric)), 0).alias(name)
            for name, metric in row_metrics.items()
        ),
        F.max(when(is_loaded, greatest(*get_columns_of_type(DateType())))).alias(
            "last_date"
        ),
    ]
