"""The finance view of activation: all of an account's contracts, merged and prorated by day.

It deliberately differs from the operational view in :mod:`revpulse.operators.snapshot`, which tracks one
contract per account and gives new contracts a grace period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from revpulse.functions.amounts import prorated_credits, round_amount
from revpulse.functions.basics import fill_null
from revpulse.operators.frames import explode_values, aggregate_by_account_and_anchor
from revpulse.operators.periods import merged_periods, periods_in_windows
from revpulse.operators.usage import trailing_usage
from revpulse.policy import STANDARD_POLICY, ActivationPolicy

IDENTITY = ("account_id", "company_name", "csm_id", "name", "region")
AMOUNTS = (
    "total_contracted_arr",
    "prorated_included_credits_90d",
    "credits_consumed_90d",
    "activated_arr",
)

_KEY = ["account_id", "anchor_date"]


def scorecard(
    accounts: DataFrame,
    contracts: DataFrame,
    usage: DataFrame,
    anchors: Sequence[date],
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return one row per account and ``anchor_date``, with the four scorecard amounts added."""
    usage_totals = trailing_usage(usage, anchors, policy.window_days)
    return scorecard_from_totals(accounts, contracts, usage_totals, anchors, policy)


def scorecard_from_totals(
    accounts: DataFrame,
    contracts: DataFrame,
    usage_totals: DataFrame,
    anchors: Sequence[date],
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build the :func:`scorecard` from trailing ``credits`` per account and anchor. Other totals pass through."""
    entitlements = aggregate_by_account_and_anchor(
        periods_in_windows(merged_periods(contracts), anchors, policy.window_days),
        anchors,
        F.sum("commit").alias("_contracted"),
        prorated_credits(F.sum("credit_days")).alias("_included"),
    )
    df = explode_values(accounts, "anchor_date", anchors)
    df = df.join(entitlements, _KEY, "left").join(usage_totals, _KEY, "left")
    included = col("_included")
    credits = fill_null("credits", 0.0)
    is_activated = (included > 0) & (credits >= included * (policy.gate_pct / 100))
    amounts = {
        "credits": credits,
        "total_contracted_arr": round_amount("_contracted"),
        "prorated_included_credits_90d": round_amount(included),
        "credits_consumed_90d": round_amount(credits),
        "activated_arr": round_amount(when(is_activated, col("_contracted"))),
    }
    return df.withColumns(amounts).drop("_contracted", "_included")
