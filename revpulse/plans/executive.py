"""Build the executive scorecard and export the executive report."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_sub,
    format_number,
    lit,
    when,
)

from revpulse import vocabulary as v
from revpulse.functions.amounts import credit_total, sum_dollars
from revpulse.functions.basics import case_when, map_lookup, fill_null
from revpulse.functions.dates import is_active_on
from revpulse.functions.display import (
    render_template,
    money,
    fill_not_available,
    whole_percent,
)
from revpulse.functions.messages import explain_flag
from revpulse.functions.rules import at_risk, is_spike_and_drop
from revpulse.operators.contracts import live_contracts
from revpulse.operators.frames import parameter_grid, union_by_name
from revpulse.operators.joins import lookup_join
from revpulse.operators.periods import merged_periods
from revpulse.operators.snapshot import with_activation
from revpulse.operators.usage import last_two_windows, trailing_usage
from revpulse.policy import ANCHOR, STANDARD_POLICY, ActivationPolicy
from revpulse.sources.releases import publish
from revpulse.sources.scratch import materialize, resolve_output_folder
from revpulse.sources.stored import write_stored
from revpulse.sources.tables import Source, Tables, resolve_tables

# The report's four tables, in display order.
SCORECARD_SHEET = "1_Executive_Scorecard"
DEFINITIONS_SHEET = "2_Metric_Definitions"
CONTRACTS_SHEET = "3_Raw_Contracts"
USAGE_SHEET = "4_Raw_Usage"

# Scorecard column definitions. Placeholders are filled in from the policy.
_DEFINITIONS = {
    v.COMMIT: "Yearly revenue of the account's largest live contract.",
    "prorated_90d": "Credits that this contract includes in {window_days} days, at 30 days to the month.",
    "consumption_90d": "Credits metered in the {window_days} days that end with the report date.",
    "consumption_pct": "Metered credits in percent of the included ones.",
    "activation_status": (
        "Onboarding during a contract's first {grace_days} days; after that Activated from {gate_pct:g}% "
        "consumption and Unactivated below. Quarantined marks an id that is no account."
    ),
    "activated_arr": "The whole commit while the account is Activated or Onboarding, otherwise nothing.",
    "edge_case_flag": "The usage or contract pattern that best explains the status.",
}


def executive_scorecard(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Write the executive scorecard: the status, edge-case flag and explanation for each account under contract.

    Usage with unknown account ids is quarantined rather than dropped, so it stays visible without counting
    toward any account's activation. The intervention job reads the stored table.
    """
    tables = resolve_tables(spark, source)
    scorecard_df = _scorecard_rows(
        _usage_by_id(tables, anchor, policy), tables.contracts, anchor, policy
    )
    return write_stored(
        scorecard_df, resolve_output_folder(spark, output, "executive-scorecard")
    )


def executive_report_export(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    file_format: str = "parquet",
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Export the executive report: the scorecard, its metric definitions and the underlying contracts and usage.

    The four tables replace the previous report atomically. Returns each table's row count and control total,
    read back from the written files, for the recipient to reconcile.
    """
    tables = resolve_tables(spark, source)
    usage_df = materialize(_usage_by_id(tables, anchor, policy))
    account_names_df = tables.accounts.select("account_id", "company_name")
    sheets = {
        SCORECARD_SHEET: _with_display_text(
            _scorecard_rows(usage_df, tables.contracts, anchor, policy)
        ),
        DEFINITIONS_SHEET: metric_definitions(spark, policy),
        CONTRACTS_SHEET: lookup_join(
            tables.contracts, account_names_df, ["account_id"], "left"
        ),
        USAGE_SHEET: usage_df.select(
            "account_id", col("credits").alias("total_90d_credits_consumed")
        ),
    }
    control_totals = {
        SCORECARD_SHEET: sum_dollars("activated_arr"),
        DEFINITIONS_SHEET: lit(None).cast("double"),
        CONTRACTS_SHEET: sum_dollars(),
        USAGE_SHEET: credit_total("total_90d_credits_consumed"),
    }
    published = publish(
        spark,
        resolve_output_folder(spark, output, "executive-report"),
        sheets,
        file_format,
    )
    summaries = (
        df.agg(
            lit(name).alias("sheet"),
            count("*").alias("row_count"),
            control_totals[name].alias("control_total"),
        )
        for name, df in published.items()
    )
    return union_by_name(*summaries)


def blended_activation_status(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each account's status with overlapping contracts merged into one period, and unknown ids quarantined.

    The period's commits and credits are summed, and the grace period runs from its start, so an overlapping
    expansion raises the allowance without restarting onboarding.
    """
    tables = resolve_tables(spark, source)
    periods_df = merged_periods(tables.contracts).filter(is_active_on(anchor))
    blended_df = periods_df.select(
        "account_id",
        lit(anchor).alias("anchor_date"),
        "start_date",
        col("commit").cast("double").alias(v.COMMIT),
        col("monthly_credits").alias(v.MONTHLY_CREDITS),
    )
    totals_df = trailing_usage(
        tables.usage, [anchor], policy.window_days, count("*").alias("logs")
    )
    status_df = _with_status(
        _totals_for_all_ids(tables.accounts, totals_df), blended_df, policy
    )
    return status_df.select(
        "account_id",
        when(col("known"), col("start_date")).alias("period_start"),
        *_display_measures(),
    )


def metric_definitions(
    spark: SparkSession, policy: ActivationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the scorecard's data dictionary, with one ``definition`` per ``column_name``."""
    definitions = {
        name: template.format(**vars(policy)) for name, template in _DEFINITIONS.items()
    }
    return parameter_grid(spark, column_name=list(definitions)).withColumn(
        "definition", map_lookup("column_name", definitions)
    )


def _usage_by_id(tables: Tables, anchor: date, policy: ActivationPolicy) -> DataFrame:
    return _totals_for_all_ids(
        tables.accounts, last_two_windows(tables.usage, anchor, policy.window_days)
    )


def _totals_for_all_ids(accounts_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return usage totals for every known account and for unknown ids with logs in the trailing window."""
    known_df = accounts_df.select(
        "account_id", "company_name", lit(True).alias("known")
    )
    joined_df = known_df.join(
        totals_df.drop("anchor_date"), "account_id", "full"
    ).fillna({"known": False, "credits": 0.0})
    return joined_df.filter(col("known") | (col("logs") > 0))


def _with_status(
    usage_df: DataFrame, active_df: DataFrame, policy: ActivationPolicy
) -> DataFrame:
    """Add the activation status, keeping only accounts with a contract in ``active_df`` and unknown ids."""
    joined_df = usage_df.join(active_df, "account_id", "left").filter(
        ~col("known") | col("start_date").isNotNull()
    )
    return with_activation(joined_df, policy)


def _display_measures() -> list[Column]:
    """Return the scorecard's measure columns, with nulls where the activation threshold does not apply."""
    is_known = col("known")
    status = col("activation_status")
    threshold_applies = is_known & (status != v.ONBOARDING)
    return [
        when(is_known, col(v.COMMIT)).alias(v.COMMIT),
        when(threshold_applies, col("prorated_90d")).alias("prorated_90d"),
        col("credits").alias("consumption_90d"),
        when(threshold_applies, col("consumption_pct")).alias("consumption_pct"),
        when(is_known, status).otherwise(v.QUARANTINED).alias("activation_status"),
        fill_null(when(is_known & ~at_risk(), col(v.COMMIT)), 0.0).alias(
            "activated_arr"
        ),
    ]


def _scorecard_rows(
    usage_df: DataFrame, contracts_df: DataFrame, anchor: date, policy: ActivationPolicy
) -> DataFrame:
    is_known = col("known")
    status = col("activation_status")
    active_df = _with_expansion(
        live_contracts(contracts_df, [anchor]), contracts_df, anchor
    )
    flag_rules = [
        (~is_known, v.ORPHANED_USAGE),
        (status == v.ONBOARDING, v.NEW_CUSTOMER),
        (col("credits") == 0, v.SHELFWARE),
        (is_spike_and_drop(policy.window_days), v.SPIKE_AND_DROP),
        (col("expanded"), v.EXPANSION),
        (status == v.ACTIVATED, v.HEALTHY),
    ]
    placeholder_name = render_template("Unknown ({id})", id=fill_null("account_id", ""))
    scorecard_df = _with_status(usage_df, active_df, policy).select(
        "account_id",
        when(is_known, col("company_name"))
        .otherwise(placeholder_name)
        .alias("account_name"),
        *_display_measures(),
        case_when(flag_rules, v.STALLED_ADOPTION).alias("edge_case_flag"),
    )
    explanation = explain_flag(
        "edge_case_flag",
        format_number("consumption_90d", 2),
        whole_percent("consumption_pct"),
    )
    return scorecard_df.withColumn("business_logic_explanation", explanation)


def _with_expansion(
    active_df: DataFrame, contracts_df: DataFrame, anchor: date
) -> DataFrame:
    """Add an ``expanded`` flag to each active contract.

    The flag is true if the contract started after January 1 of the anchor year and the account had an active
    contract with a lower commit on the previous day.
    """
    history_df = contracts_df.select("account_id", "start_date", "end_date", v.COMMIT)
    pairs_df = lookup_join(
        history_df.toDF("account_id", "first_day", "last_day", "commit"),
        active_df,
        ["account_id"],
    )
    active_day_before = date_sub("start_date", 1).between(
        col("first_day"), col("last_day")
    )
    is_expansion = (
        (col("start_date") > date(anchor.year, 1, 1))
        & active_day_before
        & (col("commit") < col(v.COMMIT))
    )
    return pairs_df.groupBy(*active_df.columns).agg(
        bool_or(is_expansion).alias("expanded")
    )


def _with_display_text(scorecard_df: DataFrame) -> DataFrame:
    formatted = {
        v.COMMIT: money(v.COMMIT, 0),
        "prorated_90d": format_number("prorated_90d", 0),
        "consumption_pct": whole_percent("consumption_pct"),
        "activated_arr": money("activated_arr", 0),
    }
    return scorecard_df.withColumns(
        {f"{name}_text": fill_not_available(text) for name, text in formatted.items()}
    )
