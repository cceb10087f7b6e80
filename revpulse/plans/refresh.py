"""Incremental refresh of a stored scorecard after period close, without a full recompute."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from revpulse.functions.amounts import credit_total, exact
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import in_window
from revpulse.operators.changes import (
    apply_changes,
    ledger_updates,
    opening_ledger,
    standing,
)
from revpulse.operators.frames import aggregate_by_account_and_anchor, union_by_name
from revpulse.operators.joins import filter_by_keys
from revpulse.operators.scorecard import AMOUNTS, scorecard, scorecard_from_totals
from revpulse.policy import ANCHOR, STANDARD_POLICY, ActivationPolicy
from revpulse.sources.scratch import materialize, resolve_output_folder
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.vocabulary import CREDITS

# Baseline columns stored alongside the current amounts: baseline column -> source column captured at close.
_AT_CLOSE = {
    "previous_contracted_arr": "total_contracted_arr",
    "previous_activated_arr": "activated_arr",
    "credits_at_close": "credits",
}


def scorecard_incremental_refresh(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Update the stored scorecard with late-arriving usage and contract changes.

    The first run stores a baseline scorecard as of the end of the anchor date (the close). Every run then upserts
    the accounts affected by later batches. Returns the current amounts alongside the baseline amounts.
    The table is stored at ``<output>/<anchor>``. Its accounts and policy are fixed at close.

    A batch may be a full history, an increment or a redelivery, because applied late logs and contract changes
    are tracked alongside the table. A duplicated log counts as many times as its highest count in any one batch.
    """
    tables = resolve_tables(spark, source)
    folder = resolve_output_folder(spark, output, "refreshed-scorecard")
    table = StoredTable(spark, f"{folder}/{anchor}", key=["account_id"])
    if not table.exists():
        store_baseline(table, tables, anchor, policy)
    refresh_affected_accounts(table, tables, anchor, policy)
    return table.read().drop("credits_at_close")


def store_baseline(
    table: StoredTable, tables: Tables, anchor: date, policy: ActivationPolicy
) -> None:
    """Write the baseline scorecard from the original contracts and the logs reported by the end of the anchor date."""
    on_time_usage = tables.usage.filter(~_sent_after(anchor))
    baseline = scorecard(
        tables.accounts, tables.contracts, on_time_usage, [anchor], policy
    )
    baseline_cols = (
        col(source_col).alias(name) for name, source_col in _AT_CLOSE.items()
    )
    table.replace(baseline.select("account_id", *AMOUNTS, *baseline_cols))


def refresh_affected_accounts(
    table: StoredTable, tables: Tables, anchor: date, policy: ActivationPolicy
) -> None:
    """Re-score the accounts with late logs or contract changes that have not been applied yet."""
    applied_logs = StoredTable(table.spark, f"{table.path}/late_logs")
    ledger = StoredTable(table.spark, f"{table.path}/contracts", key=["contract_id"])
    incoming_logs = _late_logs(tables.usage, anchor, policy.window_days)
    if not ledger.exists():
        applied_logs.replace(incoming_logs.limit(0))
        ledger.replace(opening_ledger(tables.contracts))
    new_logs = materialize(_unapplied_logs(incoming_logs, applied_logs.read()))
    updates = materialize(ledger_updates(ledger.read(), tables["contract_changes"]))
    changed_ids = union_by_name(
        new_logs.select("account_id"),
        updates.select("account_id"),
        updates.select("replaced.account_id"),
    )
    if changed_ids.isEmpty():
        return

    affected = materialize(
        filter_by_keys(table.read(), changed_ids.distinct(), "account_id").select(
            "account_id", *_AT_CLOSE
        )
    )
    late_logs = filter_by_keys(
        union_by_name(applied_logs.read(), new_logs), affected, "account_id"
    )
    credits = union_by_name(
        affected.select("account_id", col("credits_at_close").alias(CREDITS)),
        late_logs.select(
            "account_id", (exact(CREDITS) * col("copies")).cast("double").alias(CREDITS)
        ),
    )
    totals = aggregate_by_account_and_anchor(
        credits, [anchor], credit_total().alias("credits")
    )
    contracts = filter_by_keys(
        apply_changes(standing(ledger.read()), updates), affected, "account_id"
    )
    rescored = scorecard_from_totals(affected, contracts, totals, [anchor], policy)
    # Upsert the scorecard before marking changes as applied, so the next run retries them after an interruption.
    table.upsert(rescored.select("account_id", *AMOUNTS, *_AT_CLOSE))
    applied_logs.append(new_logs)
    ledger.upsert(updates.drop("replaced"))


def _late_logs(usage: DataFrame, anchor: date, days: int) -> DataFrame:
    late_usage = usage.filter(_sent_after(anchor) & in_window(anchor, days))
    return late_usage.groupBy("log_id", "account_id", CREDITS).agg(
        count("*").alias("copies")
    )


def _unapplied_logs(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the unapplied incoming logs, with ``copies`` reduced by the count applied in earlier batches."""
    applied_counts = applied.groupBy("log_id").agg(F.sum("copies").alias("applied"))
    pending = incoming.join(applied_counts, "log_id", "left").withColumn(
        "copies", col("copies") - fill_null("applied", 0)
    )
    return pending.filter(col("copies") > 0).drop("applied")


def _sent_after(anchor: date) -> Column:
    return col("reported_at") >= lit(anchor + timedelta(days=1)).cast("timestamp_ntz")
