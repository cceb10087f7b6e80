"""Column names and labels shared across jobs."""

# The three amount columns of the source tables.
COMMIT = "annual_commit_dollars"
MONTHLY_CREDITS = "included_monthly_compute_credits"
CREDITS = "compute_credits_consumed"

# Valid values in the rep table, and the sentinel value for "no filter".
REGIONS = ("AMER", "EMEA", "APAC", "LATAM")
SEGMENTS = ("Enterprise", "Mid-Market")
ALL = "All"

# Health colors that reps may enter, and the placeholder for a missing value.
GREEN = "Green"
YELLOW = "Yellow"
RED = "Red"
COLORS = (GREEN, YELLOW, RED)
UNKNOWN_COLOR = "Unknown"

# Activation statuses of an account with an active contract.
ACTIVATED = "Activated"
ONBOARDING = "Onboarding"
UNACTIVATED = "Unactivated"
STATUSES = (ACTIVATED, ONBOARDING, UNACTIVATED)

# Statuses for an id with no active contract, and for an id that matches no account.
ABSENT = "Absent"
QUARANTINED = "Quarantined"

# Anomaly flags.
DATA_DISCREPANCY = "Critical Data Discrepancy"
SPIKE_AND_DROP = "Spike & Drop"
SHELFWARE = "Shelfware"
GRACE_PERIOD = "Grace Period"
EXPANSION = "Mid-Year Expansion"
UNDER_UTILIZATION = "Severe Under-utilization"
STALLED_ADOPTION = "Stalled Adoption"

# Additional flags used only by the executive scorecard.
ORPHANED_USAGE = "Orphaned Usage"
NEW_CUSTOMER = "New Customer Grace Period"
HEALTHY = "Baseline / Healthy"
