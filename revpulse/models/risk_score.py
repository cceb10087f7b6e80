"""An interpretable health score that ranks flagged accounts for the priority queue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, least, lit, when

from revpulse.functions.amounts import ratio, round_amount
from revpulse.functions.basics import case_when, map_lookup, fill_null
from revpulse.functions.rules import at_risk, is_spike_and_drop
from revpulse.operators.ratings import with_pulse
from revpulse.operators.reps import with_rep
from revpulse.operators.snapshot import snapshot_from_totals, with_route
from revpulse.operators.usage import last_used_on, usage_to_date
from revpulse.policy import ANCHOR, STANDARD_POLICY, ActivationPolicy
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import COMMIT, GREEN, RED, YELLOW

# Maximum points per signal; they sum to 100.
POINTS = {"utilization": 45, "recency": 20, "momentum": 20, "pulse": 15}

# Fraction of the pulse points awarded for each color, and the default for any other value.
PULSE_SHARES = {GREEN: 1.0, YELLOW: 0.5, RED: 0.0}
UNRATED_SHARE = 0.25

# An account is inactive after this many days without usage, and high risk below this score.
INACTIVE_DAYS = 30
HIGH_RISK_BELOW = 60


def account_risk_score(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Assign each unactivated account a health score from 0 (worst) to 99 and a risk severity.

    The score combines utilization relative to the activation threshold, recency, usage relative to the previous
    window and the rep's rating; the rating only counts when there is metered usage. ``exposure_arr`` is the sort
    key for the queue. Because the entire commit is at risk, exposure is about half the commit even at the best
    score, and rises linearly to the full commit at a score of 0.
    """
    tables = resolve_tables(spark, source)
    totals = usage_to_date(tables.usage, anchor, policy.window_days, last_used_on())
    snapshot = snapshot_from_totals(
        with_rep(tables.accounts, tables.reps),
        tables.contracts,
        totals,
        [anchor],
        policy,
    )
    flagged = with_route(with_pulse(snapshot.filter(at_risk()), tables.ratings, anchor))
    scored = flagged.withColumn("idle_days", datediff("anchor_date", "last_used_on"))
    return scored.withColumn("health_score", _health_score(policy)).select(
        "account_id",
        "company_name",
        "region",
        COMMIT,
        "consumption_pct",
        "idle_days",
        "health_color",
        "flag",
        "action_text",
        "health_score",
        _severity(policy).alias("risk_severity"),
        round_amount(
            greatest(COMMIT, lit(0.0)) * (200 - col("health_score")) / 200
        ).alias("exposure_arr"),
    )


def _health_score(policy: ActivationPolicy) -> Column:
    has_usage = col("credits") > 0
    signals = {
        "utilization": col("consumption_pct") / policy.gate_pct,
        "recency": 1 - col("idle_days") / INACTIVE_DAYS,
        "momentum": when(has_usage, fill_null(ratio("credits", "prior_credits"), 1.0)),
        "pulse": when(
            has_usage, map_lookup("health_color", PULSE_SHARES, UNRATED_SHARE)
        ),
    }
    subscores = (
        POINTS[name] * least(greatest(signal, lit(0.0)), lit(1.0))
        for name, signal in signals.items()
    )
    return least(F.round(sum(subscores)).cast("int"), lit(99))


def _severity(policy: ActivationPolicy) -> Column:
    severity_rules = [
        (is_spike_and_drop(policy.window_days), "Severe Drop"),
        (fill_null(col("idle_days") >= INACTIVE_DAYS, True), "API Inactive"),
        (fill_null("prorated_90d", 0.0) <= 0, "No Credits Included"),
        (col("health_score") < HIGH_RISK_BELOW, "High Risk"),
    ]
    return case_when(severity_rules, "Stagnant")
