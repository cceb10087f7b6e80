"""Contract analytics: effective periods, entitlements, burn-down and renewal history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    datediff,
    struct,
    try_multiply,
    when,
)

from revpulse.functions.amounts import (
    credit_total,
    to_hundredths,
    prorated_credits,
    ratio,
)
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import is_valid_contract, in_year, quarter_ends
from revpulse.operators.contracts import largest_contract_changes
from revpulse.operators.joins import lookup_join
from revpulse.operators.periods import (
    contract_islands,
    entitlement_intervals,
    periods_in_windows,
)
from revpulse.operators.renewals import renewal_links, with_roots
from revpulse.operators.snapshot import live_accounts
from revpulse.operators.timeline import as_of_join, by_account, cumulative_rows
from revpulse.operators.usage import daily_usage
from revpulse.policy import ANCHOR, STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import COMMIT, MONTHLY_CREDITS


def merge_contract_islands(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each account's overlapping contracts into effective periods with summed dollars and credits.

    An expansion is merged with the contract it overlaps, while a renewal on the next day starts a new period.
    """
    return contract_islands(resolve_tables(spark, source).contracts).select(
        "account_id",
        "island_id",
        col("start_date").alias("effective_start_date"),
        col("end_date").alias("effective_end_date"),
        col("commit").cast("double").alias("total_commit_dollars"),
        col("monthly_credits").alias("total_monthly_credits"),
        col("contracts").alias("contracts_in_island"),
    )


def prorate_active_periods(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    policy: ActivationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each effective period's active days and prorated credits within each quarter-end window.

    These rows are the breakdown of the scorecard's denominator.
    """
    islands = contract_islands(resolve_tables(spark, source).contracts)
    return periods_in_windows(islands, quarter_ends(year), policy.window_days).select(
        "anchor_date",
        "account_id",
        "island_id",
        "active_days",
        col("commit").cast("double").alias("total_commit_dollars"),
        prorated_credits(col("credit_days")).alias("prorated_credits"),
    )


def entitlement_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Combine overlapping contracts into a timeline of the revenue and monthly credits in effect on each day.

    Unlike an effective period, it counts an expansion only from its start date.
    """
    return entitlement_intervals(resolve_tables(spark, source).contracts)


def contract_burn_down(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each log to the largest contract active that day, and find when each contract's credits ran out."""
    tables = resolve_tables(spark, source)
    first_day, last_day = tables.usage.agg(F.min("date"), F.max("date")).first()
    contract_changes = largest_contract_changes(
        tables.contracts, first_day or ANCHOR, last_day or ANCHOR
    )
    attributed = as_of_join(
        daily_usage(tables.usage), contract_changes, "contract"
    ).select("*", "contract.*")
    keys = ["account_id", "contract_id"]
    running_total = credit_total(
        "credits", over=cumulative_rows(Window.partitionBy(*keys).orderBy("date"))
    )
    allowance = prorated_credits(
        fill_null(MONTHLY_CREDITS, 0) * (datediff("end_date", "start_date") + 1)
    )
    is_exhausted = (allowance > 0) & (col("burned") >= allowance)
    burn_down = (
        attributed.filter(col("date") <= col("end_date"))
        .withColumn("burned", running_total)
        .groupBy(*keys)
        .agg(
            F.sum("logs").alias("logs"),
            credit_total("credits").alias("used_credits"),
            F.min(when(is_exhausted, col("date"))).alias("exhausted_on"),
        )
    )
    df = (
        tables.contracts.filter(is_valid_contract())
        .join(burn_down, keys, "left")
        .fillna(0, ["logs", "used_credits"])
    )
    return df.select(
        "contract_id",
        "account_id",
        "logs",
        "used_credits",
        allowance.alias("included_credits"),
        "exhausted_on",
    )


def renewal_chains(
    spark: SparkSession, source: Source, *, slack_days: int = 30
) -> DataFrame:
    """Trace each contract's renewal chain to its root contract and compute commit growth relative to the root.

    A contract renews the earlier one that ends nearest to the day before its start, within ``slack_days``.
    """
    contracts = resolve_tables(spark, source).contracts
    contracts = contracts.filter(
        col("account_id").isNotNull() & (col("start_date") < col("end_date"))
    )
    chains = with_roots(renewal_links(contracts, slack_days)).withColumnRenamed(
        "renewed_on", "start_date"
    )
    root = coalesce("root", struct("contract_id", "start_date", COMMIT))
    return lookup_join(contracts, chains, ["account_id", "start_date"], "left").select(
        "contract_id",
        "account_id",
        col("previous.contract_id").alias("previous_contract_id"),
        root["contract_id"].alias("root_contract_id"),
        fill_null("renewals", 0).alias("renewals"),
        ratio(COMMIT, root[COMMIT]).alias("growth_ratio"),
    )


def allocate_commit_to_days(
    spark: SparkSession, source: Source, *, year: int = YEAR
) -> DataFrame:
    """Allocate each account's annual commit across its usage days in proportion to the credits used.

    Shares are whole cents and the remainder goes to the last day, so they sum to the commit exactly.
    """
    tables = resolve_tables(spark, source)
    active_accounts = live_accounts(
        tables.accounts, tables.contracts, [date(year, 12, 31)]
    )
    commits = active_accounts.select(
        "account_id", to_hundredths(COMMIT).alias("cents")
    ).filter(col("cents") > 0)
    daily = daily_usage(tables.usage.filter(in_year(year))).withColumn(
        "weight", to_hundredths("credits")
    )
    # The window functions already shuffle and sort the daily rows by account, so a sort-merge join adds little cost.
    shares = (
        daily.filter(col("weight") > 0)
        .join(commits.hint("merge"), "account_id")
        .withColumns(
            {
                "weights": F.sum("weight").over(by_account()),
                "last_day": F.max("date").over(by_account()),
            }
        )
        .withColumn(
            "share", _prorate_floor(col("cents"), col("weight"), col("weights"))
        )
    )
    remainder = col("cents") - F.sum("share").over(by_account())
    allocated = col("share") + when(
        col("date") == col("last_day"), remainder
    ).otherwise(0)
    return shares.select(
        "account_id", "date", "weight", allocated.alias("allocated_cents")
    )


def _prorate_floor(total: Column, weight: Column, weight_sum: Column) -> Column:
    """Compute ``total * weight // weight_sum`` exactly in 64-bit integers, falling back to decimals on overflow."""
    long_result = call_function("div", try_multiply(total, weight), weight_sum)
    decimal_result = call_function(
        "div", total.cast("decimal(19,0)") * weight.cast("decimal(18,0)"), weight_sum
    )
    return coalesce(long_result, decimal_result)
