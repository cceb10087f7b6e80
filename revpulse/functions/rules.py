"""Business rules: activation status, anomaly routing and health colors."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import array_min, col, datediff, lit, translate, trim, when

from revpulse import vocabulary as v
from revpulse.functions.amounts import ratio
from revpulse.functions.basics import (
    ColumnOrName,
    column,
    case_when,
    map_lookup,
    fill_null,
)
from revpulse.policy import STANDARD_POLICY, ActivationPolicy

# Recommended action for each anomaly flag.
ACTIONS = {
    v.DATA_DISCREPANCY: "Audit CSM Sync",
    v.SPIKE_AND_DROP: "Escalate to TAM",
    v.SHELFWARE: "Audit Deployment",
    v.GRACE_PERIOD: "Deploying",
    v.EXPANSION: "Healthy",
    v.UNDER_UTILIZATION: "Schedule Exec Sync",
    v.STALLED_ADOPTION: "Draft Outreach Plan",
}

# Support ticket severity implied by each health color.
TICKET_SEVERITIES = {v.RED: "Sev-1 (Blocker)", v.YELLOW: "Sev-2/3 (Warning)"}
NO_TICKETS = "No Critical Tickets"

# CSS classes for the action button in the triage table.
BUTTON_ENABLED = "action-btn"
BUTTON_DISABLED = "action-btn disabled"

# Usage below this percentage of the allowance counts as severe underutilization.
SEVERE_PCT = 25

# Spike and drop: utilization is at least SPIKE_RATIO in one window and below DROP_RATIO in the next.
SPIKE_RATIO = 0.5
DROP_RATIO = 0.25

# Monthly usage at or above this multiple of the included credits counts as an overage.
OVERAGE_RATIO = 1.2

# Using at least this fraction of the annual credits in January counts as an early burn.
BURN_SHARE = 0.9

# Minimum ratio of monthly usage to monthly credits for each color. Heavy overage is a billing risk.
COLOR_BANDS = ((1.15, v.YELLOW), (0.55, v.GREEN), (0.25, v.YELLOW))


def window_allowance(days: int | Column) -> Column:
    """Return a contract's credit allowance for a window of ``days`` days, assuming 30-day months."""
    return col(v.MONTHLY_CREDITS).cast("double") * days / 30


def consumption_pct(
    credits: ColumnOrName, policy: ActivationPolicy = STANDARD_POLICY
) -> Column:
    """Return credits used as a percentage of the contract's allowance, or 0 if it has no allowance."""
    return fill_null(ratio(credits, window_allowance(policy.window_days)) * 100, 0.0)


def activation_status(
    day: ColumnOrName, pct: Column, policy: ActivationPolicy = STANDARD_POLICY
) -> Column:
    """Return a contract's activation status on ``day``, given its usage percentage ``pct``.

    The grace period takes precedence over the usage threshold.
    """
    in_grace_period = datediff(day, "start_date") < policy.grace_days
    return case_when(
        [(in_grace_period, v.ONBOARDING), (pct >= policy.gate_pct, v.ACTIVATED)],
        v.UNACTIVATED,
    )


def at_risk() -> Column:
    """Return whether a row's revenue is at risk. Onboarding revenue counts as activated."""
    return col("activation_status") == v.UNACTIVATED


def is_spike_and_drop(
    days: int, spike_ratio: float = SPIKE_RATIO, drop_ratio: float = DROP_RATIO
) -> Column:
    """Return whether utilization fell from at least ``spike_ratio`` in the prior window to below ``drop_ratio``."""
    allowance = window_allowance(days)
    return (ratio("prior_credits", allowance) >= spike_ratio) & (
        ratio("credits", allowance) < drop_ratio
    )


def burned_in_january(
    monthly_usage: Column, monthly_credits: Column, min_share: float = BURN_SHARE
) -> Column:
    """Return whether January usage (the first of 12 monthly totals) is at least ``min_share`` of annual credits."""
    return ratio(monthly_usage[0], monthly_credits * 12) >= min_share


def has_sustained_overage(
    monthly_usage: Column, monthly_credits: Column, min_ratio: float = OVERAGE_RATIO
) -> Column:
    """Return whether usage in every month is at least ``min_ratio`` times the included credits."""
    return ratio(array_min(monthly_usage), monthly_credits) >= min_ratio


def anomaly_flag(
    pct: ColumnOrName, color: ColumnOrName, override_rule: ColumnOrName | None = None
) -> Column:
    """Classify an anomaly from measured usage, the rep-assigned health color and an optional manual override."""
    pct = column(pct)
    override = lit("") if override_rule is None else column(override_rule)
    zero_usage_flag = case_when(
        [
            (column(color) == v.GREEN, v.DATA_DISCREPANCY),
            (override == "spike", v.SPIKE_AND_DROP),
        ],
        v.SHELFWARE,
    )
    default_flag = when((pct > 0) & (pct < SEVERE_PCT), v.UNDER_UTILIZATION).otherwise(
        v.STALLED_ADOPTION
    )
    override_flags = {
        "spike": v.SPIKE_AND_DROP,
        "grace": v.GRACE_PERIOD,
        "expansion": v.EXPANSION,
    }
    return when(pct == 0, zero_usage_flag).otherwise(
        map_lookup(override, override_flags, default_flag)
    )


def action_text(flag: ColumnOrName) -> Column:
    """Return the recommended action for an anomaly flag."""
    return map_lookup(flag, ACTIONS)


def button_style(flag: ColumnOrName) -> Column:
    """Return the action button's CSS classes. The button is disabled for informational flags."""
    return when(
        column(flag).isin(v.GRACE_PERIOD, v.EXPANSION), BUTTON_DISABLED
    ).otherwise(BUTTON_ENABLED)


def ticket_severity(color: ColumnOrName) -> Column:
    """Map a health color to a ticket severity."""
    return map_lookup(color, TICKET_SEVERITIES, NO_TICKETS)


def color_for_usage(monthly_ratio: ColumnOrName) -> Column:
    """Map the ratio of monthly usage to monthly credits to a health color."""
    monthly_ratio = column(monthly_ratio)
    return case_when(
        [(monthly_ratio >= lower_bound, color) for lower_bound, color in COLOR_BANDS],
        v.RED,
    )


def normalized_rep_id(rep_id: ColumnOrName) -> Column:
    """Replace underscores in a rep ID with hyphens, e.g. ``CSM_001`` becomes ``CSM-001``."""
    return translate(rep_id, "_", "-")


def normalize_account_id(account_id: ColumnOrName) -> Column:
    """Trim spaces and lowercase ASCII letters in an account ID to correct common metering configuration errors."""
    return translate(trim(account_id), string.ascii_uppercase, string.ascii_lowercase)
