"""Streaming job that maintains contracted revenue per rep from the contract change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from revpulse.functions.amounts import exact
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import is_active_on
from revpulse.operators.changes import ledger_updates, opening_ledger, standing
from revpulse.operators.frames import union_by_name
from revpulse.operators.joins import filter_by_keys
from revpulse.operators.reps import with_rep
from revpulse.policy import ANCHOR
from revpulse.sources.scratch import materialize, resolve_output_folder
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Source, resolve_tables
from revpulse.streaming.feeds import read_feed, run_stream
from revpulse.streaming.totals import upsert_totals
from revpulse.vocabulary import COMMIT

_BOOK_KEYS = ["csm_id", "region"]


def stream_contracted_arr(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each rep's active contract count, account count and contracted revenue as contracts change.

    Each micro-batch looks up its contracts in the ledger once, retracts their old rows and adds the new ones. A
    stored count of active contracts per account determines when the account enters or leaves its rep's book.
    Accounts without a matching rep are aggregated under a null ``csm_id``. Rep assignments are snapshotted on
    the first run. Totals are written to ``<output>/<anchor>/totals``.
    """
    tables = resolve_tables(spark, source)
    folder = f"{resolve_output_folder(spark, output, 'contracted-revenue')}/{anchor}"
    contract_counts = StoredTable(spark, f"{folder}/holdings", key=["account_id"])
    ledger = StoredTable(spark, f"{folder}/contracts", key=["contract_id"])
    totals = StoredTable(spark, f"{folder}/totals", key=_BOOK_KEYS)

    def on_batch(changes: DataFrame, batch_id: int) -> None:
        updates = materialize(ledger_updates(ledger.read(), changes))
        # Write order matters: each step reads tables that later steps modify, so the ledger must be updated last.
        if not contract_counts.has_batch(batch_id):
            retractions = updates.select("replaced.*", lit(-1).alias("sign"))
            deltas = _compute_account_deltas(
                union_by_name(
                    retractions, standing(updates).withColumn("sign", lit(1))
                ),
                anchor,
            )
            account_deltas = materialize(
                filter_by_keys(contract_counts.read(), deltas, "account_id").join(
                    deltas, "account_id"
                )
            )
            upsert_totals(totals, _aggregate_book_deltas(account_deltas), batch_id)
            contract_counts.upsert(
                _compute_updated_contract_counts(account_deltas), batch_id=batch_id
            )
        ledger.upsert(updates.drop("replaced"))

    if not totals.exists():
        ledger.replace(opening_ledger(tables.contracts))
        account_reps = with_rep(tables.accounts, tables.reps).select(
            "account_id", *_BOOK_KEYS, lit(0).alias("held")
        )
        initial_deltas = account_reps.join(
            _compute_account_deltas(
                tables.contracts.withColumn("sign", lit(1)), anchor
            ),
            "account_id",
            "left",
        )
        contract_counts.replace(_compute_updated_contract_counts(initial_deltas))
        totals.replace(_aggregate_book_deltas(initial_deltas.dropna(subset=["gained"])))
    run_stream(
        read_feed(tables, "contract_changes", files_per_batch), folder, on_batch, every
    )
    rep_totals = totals.read().filter(col("live_contracts") > 0)
    return rep_totals.withColumn("contracted_arr", col("contracted_arr").cast("double"))


def _compute_account_deltas(signed_contracts: DataFrame, anchor: date) -> DataFrame:
    """Return each account's net change in active contracts (``gained``) and ``commit``, weighted by ``sign``."""
    commit_delta = F.sum(exact(col("sign") * col(COMMIT))).alias("commit")
    return (
        signed_contracts.filter(is_active_on(anchor))
        .groupBy("account_id")
        .agg(F.sum("sign").alias("gained"), commit_delta)
    )


def _compute_updated_contract_counts(account_deltas: DataFrame) -> DataFrame:
    return account_deltas.select(
        "account_id", *_BOOK_KEYS, (col("held") + fill_null("gained", 0)).alias("held")
    )


def _aggregate_book_deltas(account_deltas: DataFrame) -> DataFrame:
    was_active = col("held") > 0
    is_active = col("held") + col("gained") > 0
    return account_deltas.groupBy(*_BOOK_KEYS).agg(
        F.sum("gained").alias("live_contracts"),
        (count_if(is_active) - count_if(was_active)).alias("accounts"),
        F.sum("commit").alias("contracted_arr"),
    )
