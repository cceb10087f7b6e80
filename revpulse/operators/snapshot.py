"""The operational view of activation: each account measured against its largest live contract."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from revpulse.functions.amounts import sum_dollars
from revpulse.functions.basics import ColumnOrName, fill_null
from revpulse.functions.rules import (
    action_text,
    activation_status,
    anomaly_flag,
    at_risk,
    consumption_pct,
    ticket_severity,
    window_allowance,
)
from revpulse.operators.contracts import live_contracts
from revpulse.operators.usage import trailing_usage
from revpulse.policy import STANDARD_POLICY, ActivationPolicy


def snapshot(
    accounts: DataFrame,
    contracts: DataFrame,
    usage: DataFrame,
    anchors: Sequence[date],
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each account's contract and status for every ``anchor_date`` on which it has a live contract."""
    usage_totals = trailing_usage(usage, anchors, policy.window_days)
    return snapshot_from_totals(accounts, contracts, usage_totals, anchors, policy)


def snapshot_from_totals(
    accounts: DataFrame,
    contracts: DataFrame,
    usage_totals: DataFrame,
    anchors: Sequence[date],
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build the :func:`snapshot` from trailing ``credits`` per account and anchor. Other totals pass through."""
    live_df = live_accounts(accounts, contracts, anchors)
    return with_activation(
        live_df.join(usage_totals, ["account_id", "anchor_date"], "left"), policy
    )


def live_accounts(
    accounts: DataFrame, contracts: DataFrame, anchors: Sequence[date]
) -> DataFrame:
    """Join each account to its largest live contract, for every ``anchor_date`` on which it has one."""
    return live_contracts(contracts, anchors).join(accounts, "account_id")


def with_activation(
    df: DataFrame, policy: ActivationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add allowance, consumption percent and status to rows with a contract, an anchor and ``credits``."""
    credits = fill_null("credits", 0.0)
    pct = consumption_pct(credits, policy)
    return df.withColumns(
        {
            "credits": credits,
            "prorated_90d": window_allowance(policy.window_days),
            "consumption_pct": pct,
            "activation_status": activation_status("anchor_date", pct, policy),
        }
    )


def with_route(df: DataFrame, pin_rule: ColumnOrName | None = None) -> DataFrame:
    """Add ``tickets``, ``flag`` and ``action_text`` to rows with a consumption percent and a health color."""
    flag = anomaly_flag("consumption_pct", "health_color", pin_rule)
    flagged_df = df.withColumns(
        {"tickets": ticket_severity("health_color"), "flag": flag}
    )
    return flagged_df.withColumn("action_text", action_text("flag"))


def headline_figures() -> list[Column]:
    """Return snapshot aggregates: total and unactivated account counts, and total, activated and at-risk ARR."""
    return [
        count("account_id").alias("accounts"),
        count_if(at_risk()).alias("unactivated_accounts"),
        sum_dollars().alias("total_arr"),
        sum_dollars(where=~at_risk()).alias("activated_arr"),
        sum_dollars(where=at_risk()).alias("risk_arr"),
    ]
