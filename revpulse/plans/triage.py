"""Triage jobs that route and prioritize unactivated accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc_nulls_last, isnull, lit, when

from revpulse import vocabulary as v
from revpulse.functions.amounts import sum_dollars, percent
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import in_window, quarter_end
from revpulse.functions.display import compact_money, usage_percent
from revpulse.functions.rules import at_risk, button_style, is_spike_and_drop
from revpulse.operators.joins import lookup_join, filter_by_keys
from revpulse.operators.ranking import with_row_number, top_per_group
from revpulse.operators.ratings import with_pulse
from revpulse.operators.reps import accounts_in_slice, with_rep
from revpulse.operators.snapshot import snapshot, snapshot_from_totals, with_route
from revpulse.operators.usage import last_two_windows
from revpulse.policy import ANCHOR, STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.releases import publish_json
from revpulse.sources.scratch import cached, materialize, resolve_output_folder
from revpulse.sources.tables import Source, Tables, resolve_tables

# Column values that override the source data for accounts pinned with the "discrepancy" rule.
_DISCREPANCY_OVERRIDES = {
    "consumption_pct": 0.0,
    "health_color": v.GREEN,
    "activation_status": v.UNACTIVATED,
}


def route_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Assign each unactivated account an anomaly flag, a recommended action and a ticket severity.

    Zero usage with a Green rating suggests bad data or an inaccurate rating by the rep. Zero usage otherwise
    suggests a deployment issue, and low usage an adoption issue.
    """
    tables = resolve_tables(spark, source)
    snapshot_df = snapshot(
        tables.accounts, tables.contracts, tables.usage, [anchor], policy
    )
    return routed_anomalies(snapshot_df, tables, anchor).select(
        "account_id",
        "company_name",
        v.COMMIT,
        "consumption_pct",
        "health_color",
        "tickets",
        "flag",
        "action_text",
    )


def triage_table(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    quarter: str = "Q4",
    region: str = v.ALL,
    segment: str = v.ALL,
    size: int = 100,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Publish the triage table as JSON: pinned accounts first, then the ``size`` largest unactivated accounts.

    Each row of the optional ``pinned_accounts`` table pins all accounts with that company name, and its
    rule can override the routing.
    """
    tables = resolve_tables(spark, source)
    anchor = quarter_end(year, quarter)
    pins = tables.optional("pinned_accounts").withColumn("pinned", lit(True))
    accounts = accounts_in_slice(tables.accounts, tables.reps, region, segment)
    accounts = lookup_join(accounts, pins, ["company_name"], "left").fillna(
        {"pinned": False}
    )
    is_pinned = col("pinned")
    snapshot_df = snapshot(
        accounts, tables.contracts, tables.usage, [anchor], policy
    ).filter(is_pinned | at_risk())
    columns = [
        "account_id",
        "company_name",
        v.COMMIT,
        "pinned",
        "pin_rule",
        "consumption_pct",
        "activation_status",
    ]
    with cached(snapshot_df.select(*columns)) as candidates:
        top_unpinned = (
            candidates.filter(~is_pinned).orderBy(*_order_by_commit_desc()).limit(size)
        )
        selected = materialize(candidates.filter(is_pinned).unionByName(top_unpinned))
    order = [
        is_pinned.desc(),
        when(~is_pinned, col(v.COMMIT)).desc_nulls_last(),
        "account_id",
    ]
    rated = with_pulse(
        with_row_number(selected, order),
        filter_by_keys(tables.ratings, selected, "account_id"),
        anchor,
    )
    triage_df = _as_table_rows(rated).orderBy("position")
    return publish_json(triage_df, resolve_output_folder(spark, output, "triage-table"))


def rep_work_queues(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    size: int = 10,
    quiet_days: int = 30,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each rep's ``size`` largest unactivated accounts with no outreach in the last ``quiet_days`` days.

    Accounts without a matching rep share a single queue so that they are not dropped.
    """
    tables = resolve_tables(spark, source)
    snapshot_df = snapshot(
        with_rep(tables.accounts, tables.reps),
        tables.contracts,
        tables.usage,
        [anchor],
        policy,
    )
    contacted = _contacted_accounts(tables, anchor, quiet_days)
    uncontacted = routed_anomalies(snapshot_df, tables, anchor).join(
        contacted, "account_id", "left_anti"
    )
    queues = top_per_group(
        uncontacted, "csm_id", _order_by_commit_desc(), size, row_id="account_id"
    )
    queue_length = col("group_size").alias("waiting_accounts")
    return queues.select(
        "account_id",
        "csm_id",
        "position",
        queue_length,
        v.COMMIT,
        "flag",
        "action_text",
    )


def alert_coverage(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    quiet_days: int = 30,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Summarize open alerts, recent outreach and uncontacted at-risk revenue by region and flag."""
    tables = resolve_tables(spark, source)
    snapshot_df = snapshot(
        with_rep(tables.accounts, tables.reps),
        tables.contracts,
        tables.usage,
        [anchor],
        policy,
    )
    contacted = _contacted_accounts(tables, anchor, quiet_days).withColumn(
        "contacted", lit(True)
    )
    return (
        routed_anomalies(snapshot_df, tables, anchor)
        .join(contacted, "account_id", "left")
        .groupBy("region", "flag")
        .agg(
            count("*").alias("alerts"),
            count("contacted").alias("with_outreach"),
            sum_dollars().alias("risk_arr"),
            sum_dollars(where=isnull("contacted")).alias("unattended_arr"),
        )
    )


def risk_breakdown(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Aggregate unactivated accounts and their revenue by anomaly flag.

    A detected spike and drop gets its own flag, which takes precedence over all others except data discrepancy.
    """
    tables = resolve_tables(spark, source)
    totals = last_two_windows(tables.usage, anchor, policy.window_days)
    snapshot_df = snapshot_from_totals(
        tables.accounts, tables.contracts, totals, [anchor], policy
    )
    has_spike_and_drop = is_spike_and_drop(policy.window_days) & (
        col("flag") != v.DATA_DISCREPANCY
    )
    flag_totals = (
        routed_anomalies(snapshot_df, tables, anchor)
        .groupBy(
            when(has_spike_and_drop, v.SPIKE_AND_DROP)
            .otherwise(col("flag"))
            .alias("flag")
        )
        .agg(count("*").alias("accounts"), sum_dollars().alias("risk_arr"))
    )
    global_window = (
        Window.partitionBy()
    )  # A single partition is safe: there are at most five flags.
    shares = {"account_share_pct": "accounts", "arr_share_pct": "risk_arr"}
    return flag_totals.withColumns(
        {
            name: fill_null(percent(metric, F.sum(metric).over(global_window)), 0.0)
            for name, metric in shares.items()
        }
    )


def routed_anomalies(snapshot_df: DataFrame, tables: Tables, anchor: date) -> DataFrame:
    """Return the unactivated rows of a snapshot with their latest rating and routing columns."""
    return with_route(with_pulse(snapshot_df.filter(at_risk()), tables.ratings, anchor))


def _contacted_accounts(tables: Tables, anchor: date, lookback_days: int) -> DataFrame:
    actions = tables["agent_actions"].withColumn("date", col("queued_at").cast("date"))
    return (
        actions.filter(in_window(anchor, lookback_days)).select("account_id").distinct()
    )


def _order_by_commit_desc() -> list[Column]:
    return [desc_nulls_last(v.COMMIT), asc("account_id")]


def _as_table_rows(df: DataFrame) -> DataFrame:
    has_override = col("pin_rule") == "discrepancy"
    overrides = {
        name: when(has_override, val).otherwise(col(name))
        for name, val in _DISCREPANCY_OVERRIDES.items()
    }
    return with_route(df.withColumns(overrides), "pin_rule").select(
        "account_id",
        col("position").cast("int"),
        col("company_name").alias("account"),
        col(v.COMMIT).alias("arr_raw"),
        compact_money(v.COMMIT).alias("arr"),
        usage_percent("consumption_pct").alias("usage"),
        "health_color",
        "tickets",
        col("activation_status").alias("status"),
        "flag",
        "action_text",
        button_style("flag").alias("btn_style"),
    )
