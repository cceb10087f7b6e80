"""Detectors for patterns that precede churn or billing disputes."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_first,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    floor,
    greatest,
    least,
    lit,
    median,
    unix_date,
)

from revpulse.errors import ConfigurationError
from revpulse.functions import rules
from revpulse.functions.amounts import array_sum, credit_total, ratio
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import in_window, in_year, year_bounds
from revpulse.operators import checks
from revpulse.operators.contracts import primary_credits
from revpulse.operators.frames import union_by_name
from revpulse.operators.joins import filter_known_accounts
from revpulse.operators.periods import coverage_gaps, expansions
from revpulse.operators.ratings import with_pulse
from revpulse.operators.snapshot import snapshot, snapshot_from_totals
from revpulse.operators.timeline import by_account, preceding_rows
from revpulse.operators.usage import (
    credits_by_month,
    daily_usage,
    last_two_windows,
    last_used_on,
    trailing_usage,
    usage_to_date,
)
from revpulse.policy import ANCHOR, STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.schemas import LOG_COLUMNS
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.vocabulary import ACTIVATED, COMMIT, CREDITS, GREEN, RED, YELLOW

# Scale factor for the modified z-score, based on the median absolute deviation (Iglewicz and Hoaglin, 1993).
_MAD_SCALE = 0.6745


def detect_spike_drop(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    high: float = rules.SPIKE_RATIO,
    low: float = rules.DROP_RATIO,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Find accounts that used at least ``high`` of their allowance in the prior window and now use under ``low``.

    This typically indicates a migration that started well and then stalled.
    """
    tables = resolve_tables(spark, source)
    totals_df = last_two_windows(tables.usage, anchor, policy.window_days)
    snapshot_df = snapshot_from_totals(
        tables.accounts, tables.contracts, totals_df, [anchor], policy
    )
    return snapshot_df.filter(
        rules.is_spike_and_drop(policy.window_days, high, low)
    ).select(
        "account_id",
        COMMIT,
        "prior_credits",
        col("credits").alias("recent_credits"),
        ratio("prior_credits", "prorated_90d").alias("prior_ratio"),
        ratio("credits", "prorated_90d").alias("recent_ratio"),
    )


def detect_fading_activation(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    recent_days: int = 30,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Find activated accounts whose consumption in the last ``recent_days`` days is below the activation threshold.

    These accounts are activated only because of older usage. Without intervention, they become unactivated as
    that usage leaves the trailing window.
    """
    if not 0 < recent_days < policy.window_days:
        raise ConfigurationError(
            f"recent_days must lie inside the window of {policy.window_days} days"
        )
    tables = resolve_tables(spark, source)
    recent_credits = credit_total(where=in_window(anchor, recent_days)).alias(
        "recent_credits"
    )
    totals_df = trailing_usage(
        tables.usage, [anchor], policy.window_days, recent_credits
    )
    snapshot_df = snapshot_from_totals(
        tables.accounts, tables.contracts, totals_df, [anchor], policy
    )
    recent_pct = rules.consumption_pct(
        "recent_credits", replace(policy, window_days=recent_days)
    )
    fading_df = snapshot_df.filter(
        (col("activation_status") == ACTIVATED) & (recent_pct < policy.gate_pct)
    )
    return fading_df.select(
        "account_id",
        "rep_id",
        COMMIT,
        "consumption_pct",
        recent_pct.alias("recent_pct"),
    )


def detect_month1_burn(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    share: float = rules.BURN_SHARE,
) -> DataFrame:
    """Find accounts that consumed at least ``share`` of the year's included credits in January."""
    monthly_usage = col("by_month")
    annual_credits = col("monthly_credits") * 12
    usage_df = _months_and_allowance(resolve_tables(spark, source), year)
    return usage_df.filter(
        rules.burned_in_january(monthly_usage, col("monthly_credits"), share)
    ).select(
        "account_id",
        annual_credits.alias("annual_credits"),
        monthly_usage[0].alias("month1_credits"),
        array_sum(monthly_usage).alias("year_credits"),
        ratio(monthly_usage[0], annual_credits).alias("burn_ratio"),
        ratio(monthly_usage[0], array_sum(monthly_usage)).alias("month1_share"),
    )


def detect_overage(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    multiple: float = rules.OVERAGE_RATIO,
) -> DataFrame:
    """Find accounts that used ``multiple`` times their allowance in all twelve months and need a larger plan."""
    monthly_usage = col("by_month")
    allowance = col("monthly_credits")
    usage_df = _months_and_allowance(resolve_tables(spark, source), year)
    return usage_df.filter(
        rules.has_sustained_overage(monthly_usage, allowance, multiple)
    ).select(
        "account_id",
        allowance,
        ratio(array_min(monthly_usage), allowance).alias("min_ratio"),
        ratio(array_max(monthly_usage), allowance).alias("max_ratio"),
        (array_sum(monthly_usage) - allowance * 12).alias("excess_credits"),
    )


def detect_expansion(spark: SparkSession, source: Source) -> DataFrame:
    """Find contracts that start while an earlier contract of the same account is active, and compare their sizes."""
    return expansions(resolve_tables(spark, source).contracts)


def detect_watermelon(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Find accounts that are rated Green despite zero utilization, known as "watermelon" accounts."""
    tables = resolve_tables(spark, source)
    totals_df = usage_to_date(tables.usage, anchor, policy.window_days, last_used_on())
    snapshot_df = snapshot_from_totals(
        tables.accounts, tables.contracts, totals_df, [anchor], policy
    )
    return _filter_unused_by_rating(
        snapshot_df, tables, anchor, [GREEN], "last_used_on"
    )


def detect_shelfware_pulse(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Find accounts with zero utilization that the rep rates Red or Yellow, which calls for a deployment audit."""
    tables = resolve_tables(spark, source)
    green_ratings_df = tables.ratings.filter(
        (col("health_color") == GREEN) & (col("date") <= anchor)
    )
    last_green_df = green_ratings_df.groupBy("account_id").agg(
        F.max("date").alias("last_green_on")
    )
    snapshot_df = snapshot(
        tables.accounts, tables.contracts, tables.usage, [anchor], policy
    )
    snapshot_df = snapshot_df.join(last_green_df, "account_id", "left")
    return _filter_unused_by_rating(
        snapshot_df, tables, anchor, [RED, YELLOW], "last_green_on"
    )


def detect_post_contract(
    spark: SparkSession, source: Source, *, min_days: int = checks.POST_CONTRACT_DAYS
) -> DataFrame:
    """Find unbilled usage logged at least ``min_days`` days after an account's last contract ended."""
    tables = resolve_tables(spark, source)
    unbilled_df = checks.post_contract_usage(
        tables.usage, tables.accounts, tables.contracts, min_days
    )
    return unbilled_df.select(
        *LOG_COLUMNS, "latest_contract_end_date", "days_after_end"
    )


def detect_idle_streaks(
    spark: SparkSession, source: Source, *, year: int = YEAR, min_days: int = 14
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days in which an account was under contract with no usage.

    Streaks are computed as the gaps between non-idle intervals (days with usage and periods without a contract),
    which avoids generating a row per idle day.
    """
    tables = resolve_tables(spark, source)
    year_start, year_end = year_bounds(year)
    # No streak fits between two usage dates in the same min_days bucket, so each bucket collapses to one interval.
    date_bucket = floor(unix_date("date") / min_days)
    grouped_usage = tables.usage.filter(in_year(year) & (col(CREDITS) > 0)).groupBy(
        "account_id", date_bucket
    )
    usage_intervals_df = grouped_usage.agg(
        F.min("date").alias("gap_from"), F.max("date").alias("gap_to")
    )
    contract_gaps_df = coverage_gaps(tables.accounts, tables.contracts)
    non_idle_df = union_by_name(
        usage_intervals_df.select("account_id", "gap_from", "gap_to"),
        contract_gaps_df.select(
            "account_id", "gap_from", fill_null("gap_to", date.max).alias("gap_to")
        ),
    )
    previous_end = F.max("gap_to").over(
        preceding_rows(by_account(asc_nulls_first("gap_from")))
    )
    bounds_df = non_idle_df.withColumn("interrupted_until", previous_end).dropna()
    streaks_df = bounds_df.select(
        "account_id",
        greatest(date_add("interrupted_until", 1), lit(year_start)).alias("idle_from"),
        least(date_sub("gap_from", 1), lit(year_end)).alias("idle_to"),
    ).withColumns(
        {
            "idle_days": datediff("idle_to", "idle_from") + 1,
            "ongoing": col("idle_to") == year_end,
        }
    )
    return filter_known_accounts(
        streaks_df.filter(col("idle_days") >= min_days), tables.accounts
    )


def detect_usage_outliers(
    spark: SparkSession, source: Source, *, min_days: int = 20, min_score: float = 3.5
) -> DataFrame:
    """Find outliers in each account's daily usage, such as a migration spike.

    Uses the modified z-score, because the median and the median absolute deviation are robust to outliers.
    """
    tables = resolve_tables(spark, source)
    deviation = col("credits") - col("median_credits")
    scored_df = (
        daily_usage(tables.usage)
        .withColumn("days", count("*").over(by_account()))
        .withColumn("median_credits", median("credits").over(by_account()))
        .withColumn("mad", median(F.abs(deviation)).over(by_account()))
        .withColumn("score", ratio(_MAD_SCALE * deviation, "mad"))
        .filter((col("days") >= min_days) & (F.abs("score") > min_score))
    )
    outliers_df = scored_df.select(
        "account_id", "date", "credits", "median_credits", "mad", "score"
    )
    return filter_known_accounts(outliers_df, tables.accounts)


def _months_and_allowance(tables: Tables, year: int) -> DataFrame:
    allowances_df = filter_known_accounts(
        primary_credits(tables.contracts, year), tables.accounts
    )
    return credits_by_month(tables.usage.filter(in_year(year)), year).join(
        allowances_df, "account_id"
    )


def _filter_unused_by_rating(
    df: DataFrame, tables: Tables, anchor: date, colors: list[str], extra_column: str
) -> DataFrame:
    rated_df = with_pulse(
        df.filter(col("consumption_pct") == 0), tables.ratings, anchor
    )
    return rated_df.filter(col("health_color").isin(colors)).select(
        "account_id",
        "rep_id",
        COMMIT,
        col("credits").alias("credits_90d"),
        "health_color",
        "rated_on",
        extra_column,
    )
