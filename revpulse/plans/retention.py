"""Activation trends over time and their relationship to revenue retention."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    least,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from revpulse.functions.amounts import credit_total, sum_dollars, percent
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import (
    is_active_on,
    is_valid_contract,
    in_any_window,
    in_window,
    quarter_ends,
    reported_after_close,
    window_start,
    year_bounds,
)
from revpulse.functions.rules import (
    activation_status,
    at_risk,
    consumption_pct,
    window_allowance,
)
from revpulse.operators.contracts import first_contracts
from revpulse.operators.frames import explode_values, pad_empty_groups
from revpulse.operators.joins import filter_known_accounts
from revpulse.operators.reps import with_rep
from revpulse.operators.snapshot import live_accounts, snapshot, snapshot_from_totals
from revpulse.operators.timeline import by_account
from revpulse.operators.usage import (
    daily_partial_sums_within,
    trailing_usage,
    with_window_deltas,
)
from revpulse.policy import ANCHOR, STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import ABSENT, COMMIT, MONTHLY_CREDITS


def status_transitions(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Aggregate account counts and revenue by status transition between consecutive quarter ends.

    An account without an active contract is ``Absent``, so new and churned customers also appear as transitions.
    """
    tables = resolve_tables(spark, source)
    anchors = quarter_ends(year)
    state_entry = struct("anchor_date", struct("activation_status", COMMIT))
    status_history = (
        snapshot(tables.accounts, tables.contracts, tables.usage, anchors, policy)
        .groupBy("account_id")
        .agg(map_from_entries(collect_list(state_entry)).alias("states"))
    )
    prev = try_element_at("states", F.last_day(add_months("anchor_date", -3)))
    curr = try_element_at("states", col("anchor_date"))
    transitions = explode_values(status_history, "anchor_date", anchors[1:]).filter(
        prev.isNotNull() | curr.isNotNull()
    )
    return transitions.groupBy(
        "anchor_date",
        fill_null(prev["activation_status"], ABSENT).alias("from_status"),
        fill_null(curr["activation_status"], ABSENT).alias("to_status"),
    ).agg(
        count("*").alias("accounts"),
        sum_dollars(prev[COMMIT]).alias("arr_before"),
        sum_dollars(curr[COMMIT]).alias("arr_after"),
    )


def net_revenue_retention(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute annual net and gross revenue retention by region and starting activation status.

    If activation is a leading indicator, unactivated accounts have lower retention. Gross retention excludes
    expansion by capping each account at its starting ARR.
    """
    tables = resolve_tables(spark, source)
    start = date(year - 1, 12, 31)
    end = date(year, 12, 31)
    revenue = (
        tables.contracts.filter(is_active_on(start) | is_active_on(end))
        .groupBy("account_id")
        .agg(
            sum_dollars(where=is_active_on(start)).alias("at_start"),
            sum_dollars(where=is_active_on(end)).alias("at_end"),
            bool_or(is_active_on(end)).alias("stayed"),
        )
    )
    cohort = snapshot(
        with_rep(tables.accounts, tables.reps),
        tables.contracts,
        tables.usage,
        [start],
        policy,
    )
    start_arr = sum_dollars("at_start")
    end_arr = sum_dollars("at_end")
    return (
        cohort.join(revenue, "account_id")
        .groupBy("activation_status", "region")
        .agg(
            count("*").alias("accounts"),
            count_if(~col("stayed")).alias("churned_accounts"),
            start_arr.alias("start_arr"),
            end_arr.alias("end_arr"),
            percent(end_arr, start_arr).alias("nrr_pct"),
            percent(sum_dollars(least("at_start", "at_end")), start_arr).alias(
                "grr_pct"
            ),
        )
    )


def renewal_risk(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    within_days: int = 90,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """List accounts whose last contract ends within ``within_days`` days, with their expiring and at-risk ARR.

    Signed renewals that have not started yet also count, so accounts renewed beyond that period are excluded.
    """
    tables = resolve_tables(spark, source)
    expiring_accounts = (
        tables.contracts.filter(is_valid_contract() & (col("end_date") >= anchor))
        .groupBy("account_id")
        .agg(
            F.max("end_date").alias("last_end_date"),
            sum_dollars(where=is_active_on(anchor)).alias("expiring_arr"),
        )
        .withColumn("days_left", datediff("last_end_date", lit(anchor)))
        .filter(col("days_left") <= within_days)
    )
    snapshot_df = snapshot(
        tables.accounts, tables.contracts, tables.usage, [anchor], policy
    )
    return snapshot_df.join(expiring_accounts, "account_id").select(
        "account_id",
        "rep_id",
        "last_end_date",
        "days_left",
        "activation_status",
        "expiring_arr",
        when(at_risk(), col("expiring_arr")).otherwise(0.0).alias("risk_arr"),
    )


def time_to_activation(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Find the date on which each customer acquired in ``year`` first passed the usage gate.

    ``within_grace`` indicates whether the account activated during the grace period.
    """
    tables = resolve_tables(spark, source)
    first_day, last_day = year_bounds(year)
    is_new = col("start_date").between(first_day, last_day) & (col(MONTHLY_CREDITS) > 0)
    new_accounts = filter_known_accounts(
        first_contracts(tables.contracts).filter(is_new), tables.accounts
    )
    start_events = new_accounts.select(
        "account_id", col("start_date").alias("date"), "start_date", MONTHLY_CREDITS
    )
    # The trailing total changes only at window boundaries, so evaluate just those dates and the contract start.
    running_window = by_account("date")
    spans = new_accounts.select(
        "account_id",
        window_start(col("start_date"), policy.window_days).alias("first_day"),
        lit(last_day).alias("last_day"),
    )
    daily = daily_partial_sums_within(
        tables.usage.filter(in_any_window(first_day, last_day, policy.window_days)),
        spans,
    )
    trailing_totals = with_window_deltas(
        start_events, daily, first_day, last_day, policy.window_days
    ).select(
        "account_id",
        "date",
        F.sum("change").over(running_window).cast("double").alias("credits"),
        *(
            F.max(name).over(running_window).alias(name)
            for name in ("start_date", MONTHLY_CREDITS)
        ),
    )
    passes_gate = consumption_pct("credits", policy) >= policy.gate_pct
    lag_days = datediff("activated_on", "start_date")
    return (
        trailing_totals.filter(col("start_date").isNotNull())
        .groupBy("account_id", "start_date")
        .agg(F.min(when(passes_gate, col("date"))).alias("activated_on"))
        .withColumns(
            {
                "days_to_activation": lag_days,
                "within_grace": fill_null(lag_days < policy.grace_days, False),
            }
        )
    )


def gate_sensitivity(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    windows: Sequence[int] = (30, 60, 90, 180),
    gates: Sequence[int] = tuple(range(10, 101, 10)),
    graces: Sequence[int] = (0, 45, 90),
) -> DataFrame:
    """Compute activated and at-risk revenue for every combination of window length, gate and grace period.

    The result shows how sensitive activated revenue is to these three parameters.
    """
    tables = resolve_tables(spark, source)
    grid = {
        "window_days": sorted({*windows}),
        "gate_pct": sorted({*gates}),
        "grace_days": sorted({*graces}),
    }
    sums = array(
        *(credit_total(where=in_window(anchor, days)) for days in grid["window_days"])
    )
    totals = trailing_usage(
        tables.usage, [anchor], max(windows), sums.alias("sums")
    ).select("account_id", "sums")
    usage_df = live_accounts(tables.accounts, tables.contracts, [anchor]).join(
        totals, "account_id", "left"
    )
    usage_df = usage_df.select(
        "*", posexplode(lit(grid["window_days"])).alias("window_index", "window_days")
    )
    credits = fill_null(get("sums", col("window_index")), 0.0)
    allowance = window_allowance(col("window_days"))
    contract_age_days = datediff(lit(anchor), "start_date")
    gates_passed = F.filter(
        lit(grid["gate_pct"]),
        lambda gate: (allowance > 0) & (credits * 100 >= allowance * gate),
    )
    active_graces = F.filter(
        lit(grid["grace_days"]), lambda grace: contract_age_days < grace
    )
    grouped = usage_df.groupBy(
        "window_days", gates_passed.alias("gates"), active_graces.alias("graces")
    ).agg(count("*").alias("accounts"), sum_dollars().alias(COMMIT))
    scenarios = explode_values(
        explode_values(grouped, "gate_pct", grid["gate_pct"]),
        "grace_days",
        grid["grace_days"],
    )
    # Accounts with the same gates and grace periods were pre-aggregated before the explode, so sum their counts.
    is_activated = array_contains("gates", col("gate_pct")) | array_contains(
        "graces", col("grace_days")
    )
    return (
        pad_empty_groups(scenarios, **grid)
        .groupBy(*grid)
        .agg(
            fill_null(F.sum(when(is_activated, col("accounts"))), 0).alias(
                "activated_accounts"
            ),
            sum_dollars(where=is_activated).alias("activated_arr"),
            sum_dollars(where=~is_activated).alias("risk_arr"),
        )
    )


def late_usage_restatement(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    wait_days: int = 1,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Report the quarter-end results affected by logs that arrived after the quarter closed.

    A quarter closes ``wait_days`` after it ends. ``restated`` flags accounts whose status changed after the close.
    """
    tables = resolve_tables(spark, source)
    anchors = quarter_ends(year)
    is_late = reported_after_close(col("anchor_date"), wait_days)
    close_aggs = [
        count_if(is_late).alias("late_logs"),
        credit_total(where=~is_late).alias("credits_at_close"),
    ]
    totals = trailing_usage(tables.usage, anchors, policy.window_days, *close_aggs)
    snapshot_df = snapshot_from_totals(
        tables.accounts, tables.contracts, totals, anchors, policy
    )
    status_at_close = activation_status(
        "anchor_date", consumption_pct("credits_at_close", policy), policy
    )
    return snapshot_df.filter(col("late_logs") > 0).select(
        "anchor_date",
        "account_id",
        "late_logs",
        "credits_at_close",
        col("credits").alias("credits_final"),
        status_at_close.alias("status_at_close"),
        col("activation_status").alias("status_final"),
        (status_at_close != col("activation_status")).alias("restated"),
    )
