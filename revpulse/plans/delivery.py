"""End-to-end pipeline that merges a CSV delivery and republishes the account snapshot."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from revpulse.operators.joins import join_on
from revpulse.operators.reps import with_rep
from revpulse.operators.snapshot import snapshot
from revpulse.plans.dashboard import account_snapshot
from revpulse.plans.ingest import append_new_logs
from revpulse.plans.quality import report_orphans_and_values
from revpulse.policy import STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.csv_records import (
    KEY_FIELDS,
    accepted,
    last_per_key,
    rejected,
    stage_records,
)
from revpulse.sources.formats import run_writes_concurrently
from revpulse.sources.schemas import CSV_SCHEMAS
from revpulse.sources.scratch import materialize, resolve_output_folder
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import (
    FrameTables,
    ParquetTables,
    Source,
    Tables,
    open_csv_folder,
    resolve_tables,
)
from revpulse.vocabulary import ABSENT, COMMIT, CREDITS

# Default anchor date of the republished snapshot: two weeks after year end.
DELIVERY_ANCHOR = date(YEAR + 1, 1, 14)

# Tables that are upserted by primary key. The others are append-only.
_KEYED_TABLES = ("csm_rep", "accounts", "contracts")


def apply_csv_delivery(
    spark: SparkSession,
    source: Source,
    *,
    delivery: str | Tables | None = None,
    anchor: date = DELIVERY_ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Merge a CSV delivery into stored copies of the five tables, validate them and republish the account snapshot.

    ``delivery`` is a folder of CSV files or a source with a ``csv_lines`` table, and defaults to ``source``. The first
    run initializes ``<output>/<table>`` from the source table. Only new or changed records are written, so applying a
    delivery is idempotent. Failed data quality checks are logged but do not fail the job. The five tables,
    ``<output>/rejected_lines`` and ``<output>/snapshot`` are committed atomically, so an interrupted run leaves them
    all unchanged.

    Returns each account's status before and after the merge.
    """
    tables = resolve_tables(spark, source)
    tables.require(*CSV_SCHEMAS)
    folder = resolve_output_folder(spark, output, "csv-delivery")
    records = stage_records(
        _read_delivery_lines(spark, delivery or source), *CSV_SCHEMAS
    )
    merge_keys = {name: [KEY_FIELDS[name]] for name in _KEYED_TABLES}
    targets = {
        name: StoredTable(spark, f"{folder}/{name}", merge_keys.get(name, ()))
        for name in CSV_SCHEMAS
    }
    rejected_table = StoredTable(spark, f"{folder}/rejected_lines")
    snapshot_table = StoredTable(spark, f"{folder}/snapshot")

    with StoredTable.together(*targets.values(), rejected_table, snapshot_table):
        merge_tasks = [
            partial(_merge, target, tables[name], records, name)
            for name, target in targets.items()
        ]
        run_writes_concurrently(
            spark, [*merge_tasks, partial(rejected_table.replace, rejected(records))]
        )
        merged = FrameTables(
            spark, **{name: target.read() for name, target in targets.items()}
        )
        report_orphans_and_values(merged)
        snapshot_table.replace(account_snapshot(merged, anchor, policy))
    after_df = snapshot_table.read()
    return _compare_snapshots(
        tables,
        merged,
        snapshot(tables.accounts, tables.contracts, tables.usage, [anchor], policy),
        after_df,
    )


def _read_delivery_lines(spark: SparkSession, delivery: Source) -> DataFrame:
    tables = resolve_tables(spark, delivery)
    if isinstance(tables, ParquetTables) and not tables.exists("csv_lines"):
        tables = open_csv_folder(spark, tables)
    return tables["csv_lines"]


def _merge(
    table: StoredTable, original: DataFrame, records: DataFrame, name: str
) -> None:
    if not table.exists():
        table.replace(original)
    if name == "daily_usage_logs":
        append_new_logs(table, records)
        return
    columns = CSV_SCHEMAS[name].names
    incoming_df = (
        (last_per_key if table.key else accepted)(records, name)
        .select(*columns)
        .distinct()
    )
    unchanged_df = join_on(
        table.read(), incoming_df, columns, "left_semi", match_nulls=True
    )
    changes_df = materialize(incoming_df.subtract(unchanged_df.distinct()))
    if not changes_df.isEmpty():
        (table.upsert if table.key else table.append)(changes_df)


def _compare_snapshots(
    original: Tables, merged: Tables, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    status = col("activation_status")
    detail_columns = ["contract_id", COMMIT, CREDITS, "health_color"]
    return (
        with_rep(merged.accounts, merged.reps)
        .select("account_id", "company_name", "region")
        .join(
            original.accounts.select("account_id", lit(False).alias("is_new")),
            "account_id",
            "left",
        )
        .join(
            before_df.select("account_id", status.alias("status_before")),
            "account_id",
            "left",
        )
        .join(
            after_df.select(
                "account_id", status.alias("status_after"), *detail_columns
            ),
            "account_id",
            "left",
        )
        .fillna({"is_new": True, "status_before": ABSENT, "status_after": ABSENT})
    )
