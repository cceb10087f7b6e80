"""Account scorecard jobs that compare contracted revenue with revenue activated by usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, rank, when

from revpulse.errors import ConfigurationError
from revpulse.functions.amounts import sum_dollars, percent, round_amount
from revpulse.functions.basics import case_when, fill_null
from revpulse.functions.dates import month_ends
from revpulse.functions.rules import at_risk
from revpulse.operators.contracts import live_contracts
from revpulse.operators.reps import with_rep
from revpulse.operators.scorecard import (
    AMOUNTS,
    IDENTITY,
    scorecard,
    scorecard_from_totals,
)
from revpulse.operators.snapshot import with_activation
from revpulse.operators.usage import usage_history
from revpulse.policy import ANCHOR, STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.scratch import resolve_output_folder
from revpulse.sources.stored import StoredTable, write_stored
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import COMMIT, ONBOARDING


def account_health_scorecard(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Publish every account's contracted and activated revenue as of the anchor date.

    An account's revenue is fully activated once its trailing usage reaches the gate percentage of its
    contracted credits for that window. Accounts without contracts or usage are included with zeros.
    The stored table is replaced only after the new one is fully written.
    """
    tables = resolve_tables(spark, source)
    scorecard_df = scorecard(
        with_rep(tables.accounts, tables.reps),
        tables.contracts,
        tables.usage,
        [anchor],
        policy,
    )
    return write_stored(
        scorecard_df.select(*IDENTITY, *AMOUNTS),
        resolve_output_folder(spark, output, "scorecard"),
    )


def scorecard_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first: date = date(YEAR, 1, 1),
    last: date = ANCHOR,
    recompute: bool = False,
    anchors_per_step: int = 12,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Backfill the scorecard history for every month end from ``first`` to ``last``, partitioned by anchor date.

    Each batch of ``anchors_per_step`` anchors scans the sources once and is written separately, so an
    interrupted backfill resumes with the missing partitions. With ``recompute``, all partitions in the
    range are overwritten and those outside it are left unchanged.
    """
    anchors = month_ends(first, last)
    if not anchors:
        raise ConfigurationError(f"there is no month end from {first} to {last}")
    tables = resolve_tables(spark, source)
    history = StoredTable(
        spark,
        resolve_output_folder(spark, output, "scorecard-history"),
        partition="anchor_date",
    )
    pending = anchors if recompute else history.missing_partitions(anchors)
    for offset in range(0, len(pending), anchors_per_step):
        batch = pending[offset : offset + anchors_per_step]
        totals = usage_history(tables.usage, batch, policy.window_days)
        scorecard_df = scorecard_from_totals(
            tables.accounts, tables.contracts, totals, batch, policy
        )
        history.replace_partitions(
            scorecard_df.select("anchor_date", "account_id", *AMOUNTS), batch
        )
    return history.read(anchors)


def scorecard_vs_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Reconcile the scorecard with the dashboard snapshot and assign each account a reason code.

    The two compute the same metrics with different rules, so finance and customer success may report different
    totals. The scorecard sums every contract period that overlaps the window and prorates daily; the
    snapshot uses a single active contract and exempts contracts in their grace period.
    """
    tables = resolve_tables(spark, source)
    scorecard_df = scorecard(
        tables.accounts, tables.contracts, tables.usage, [anchor], policy
    )
    active_contracts = live_contracts(tables.contracts, [anchor]).drop("anchor_date")
    amounts = {
        "scorecard_arr": col("total_contracted_arr"),
        "scorecard_activated_arr": col("activated_arr"),
        "snapshot_arr": round_amount(COMMIT),
        "snapshot_activated_arr": round_amount(when(~at_risk(), col(COMMIT))),
    }
    total_matches = col("scorecard_arr") == col("snapshot_arr")
    activated_matches = col("scorecard_activated_arr") == col("snapshot_activated_arr")
    reasons = [
        (total_matches & activated_matches, "same"),
        (col("contract_id").isNull(), "no_live_contract"),
        (~total_matches, "contract_total"),
        (col("activation_status") == ONBOARDING, "grace_period"),
    ]
    joined_df = with_activation(
        scorecard_df.join(active_contracts, "account_id", "left"), policy
    ).withColumns(amounts)
    return joined_df.select(
        "account_id", *amounts, case_when(reasons, "proration").alias("reason")
    )


def rep_book_ranking(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Aggregate the scorecard by rep and rank the reps within each region by activated revenue."""
    tables = resolve_tables(spark, source)
    rep_totals = (
        scorecard(tables.accounts, tables.contracts, tables.usage, [anchor], policy)
        .groupBy(col("rep_id").alias("csm_id"))
        .agg(
            count("*").alias("accounts"),
            sum_dollars("total_contracted_arr").alias("contracted_arr"),
            sum_dollars("activated_arr").alias("activated_arr"),
        )
    )
    reps = (
        tables.reps.select("csm_id", "name", "region")
        .join(rep_totals, "csm_id", "left")
        .fillna(0)
    )
    return reps.withColumns(
        {
            "activation_pct": fill_null(
                percent("activated_arr", "contracted_arr"), 0.0
            ),
            "region_rank": rank().over(
                Window.partitionBy("region").orderBy(desc("activated_arr"))
            ),
        }
    )
