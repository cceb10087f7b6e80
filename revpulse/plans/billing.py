"""Usage billing: contract overage and out-of-contract usage.

Unlike the activation reports, billing deduplicates the usage logs.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    ceil,
    coalesce,
    col,
    datediff,
    day,
    desc,
    explode,
    greatest,
    isnull,
    last,
    last_day,
    least,
    lit,
    trunc,
    when,
)

from revpulse.functions.amounts import credit_total, sum_dollars, exact, ratio
from revpulse.functions.basics import case_when, fill_null
from revpulse.functions.dates import is_active_on, is_valid_contract
from revpulse.operators.checks import rogue_usage
from revpulse.operators.contracts import order_by_amount_desc
from revpulse.operators.frames import union_by_name
from revpulse.operators.joins import join_on, lookup_join, filter_known_accounts
from revpulse.operators.periods import entitlement_intervals
from revpulse.operators.prices import PRICE, with_price
from revpulse.operators.ranking import first_per_key, sort_struct
from revpulse.operators.timeline import as_of_join, by_account, cumulative_rows
from revpulse.operators.usage import daily_usage
from revpulse.policy import ANCHOR
from revpulse.sources.schemas import LOG_COLUMNS
from revpulse.sources.scratch import resolve_output_folder, materialize_if_large
from revpulse.sources.stored import write_stored
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.vocabulary import MONTHLY_CREDITS

log = logging.getLogger(__name__)

_LINE = ["account_id", "month_start"]
_QUANTITIES = ["used_credits", "included_credits", "overage_credits"]


def overage_invoice_lines(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write one invoice line per account and month where usage under contract exceeds the included credits.

    Each contract's monthly credits are prorated by the days it covers. Overage is priced by the largest contract on
    the month's last covered day, using decimal arithmetic. Unpriced lines keep a null amount and trigger a warning.
    The whole table is overwritten, so reruns are idempotent and never double-bill.
    """
    lines = write_stored(
        _invoice_lines(resolve_tables(spark, source)),
        resolve_output_folder(spark, output, "overage-invoice-lines"),
    )
    unpriced = lines.filter(isnull(PRICE))
    count, credits = unpriced.agg(F.count("*"), credit_total("overage_credits")).first()
    if count:
        largest = unpriced.orderBy(desc("overage_credits"), *_LINE).limit(5).collect()
        details = ", ".join(
            f"{row.account_id} in {row.month_start:%Y-%m} under {row.contract_id}"
            for row in largest
        )
        log.warning(
            "%d invoice lines for %.2f credits have no price, the largest: %s",
            count,
            credits,
            details,
        )
    return lines


def unbilled_usage_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the dollar value of out-of-contract usage: in a trial, in a gap, or after the last contract lapsed.

    Each day is priced by the most recently ended contract, while trials use the next contract's initial price.
    Unpriced credits are reported separately.
    """
    tables = resolve_tables(spark, source)
    daily = _distinct_daily_usage(
        rogue_usage(tables.usage, tables.accounts, tables.contracts)
    )

    def last_non_null(column: str, order: Column) -> Column:
        return last(column, ignorenulls=True).over(cumulative_rows(by_account(order)))

    adjacent = {
        "previous": last_non_null("ending", asc("date")),
        "next": last_non_null("starting", desc("date")),
    }
    enriched = (
        union_by_name(daily, _term_bounds(tables.contracts))
        .withColumns(adjacent)
        .filter(col("logs").isNotNull())
    )
    contract = coalesce("previous", "next")
    is_unpriced = isnull(PRICE)
    attributed = enriched.select(
        *daily.columns,
        case_when(
            [(isnull("previous"), "trial"), (isnull("next"), "lapsed")], "gap"
        ).alias("kind"),
        contract["contract_id"].alias("contract_id"),
        greatest("date", contract["start_date"]).alias("priced_on"),
    )
    grouped = with_price(attributed, tables["overage_rates"]).groupBy(
        "account_id", "kind", "contract_id"
    )
    totals = {
        "logs": F.sum("logs"),
        "credits": credit_total("credits"),
        "unpriced_credits": credit_total("credits", is_unpriced),
        "unbilled_dollars": credit_total(col("credits") * col(PRICE)) / 100,
    }
    date_range = {"first_date": F.min("date"), "last_date": F.max("date")}
    aggregated = grouped.agg(
        *(expr.alias(name) for name, expr in (date_range | totals).items())
    )
    return aggregated.select("account_id", *date_range, "kind", "contract_id", *totals)


def upsell_candidates(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    months: int = 6,
    min_months: int = 3,
) -> DataFrame:
    """Find customers with overage in at least ``min_months`` of the last ``months`` and size an expansion to cover it.

    ``extra_monthly_credits`` is the mean monthly overage over the whole lookback period. ``expansion_arr`` prices it
    at the active contracts' rate per credit, for comparison with the overage charges in ``billed_dollars``.
    """
    tables = resolve_tables(spark, source)
    start_date = add_months(lit(anchor.replace(day=1)), 1 - months)
    recent_overage = (
        _invoice_lines(tables, col("date").between(start_date, anchor))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("months_over"),
            (fill_null(F.sum("amount_cents"), 0) / 100).alias("billed_dollars"),
            ceil(credit_total("overage_credits") / months).alias(
                "extra_monthly_credits"
            ),
        )
    )
    active = tables.contracts.filter(is_active_on(anchor)).groupBy("account_id")
    entitlements = active.agg(
        sum_dollars().alias("contracted_arr"),
        F.sum(MONTHLY_CREDITS).alias("monthly_credits"),
    )
    expansion = ratio(
        col("contracted_arr") * col("extra_monthly_credits"), "monthly_credits"
    )
    candidates = recent_overage.filter(col("months_over") >= min_months).join(
        entitlements, "account_id"
    )
    output_columns = [
        "account_id",
        "months_over",
        "billed_dollars",
        "contracted_arr",
        "extra_monthly_credits",
    ]
    return candidates.select(*output_columns, expansion.alias("expansion_arr"))


def _invoice_lines(tables: Tables, date_filter: Column | None = None) -> DataFrame:
    overage_months = _months_over_allowance(
        tables,
        tables.usage if date_filter is None else tables.usage.filter(date_filter),
    )
    active = lookup_join(
        tables.contracts,
        overage_months,
        ["account_id"],
        where=is_active_on(col("priced_on")),
    )
    largest_contracts = first_per_key(
        active,
        _LINE,
        order_by_amount_desc(),
        [*_QUANTITIES, "contract_id", "priced_on"],
    )
    return with_price(largest_contracts, tables["overage_rates"]).select(
        *_LINE,
        *(col(name).cast("double") for name in _QUANTITIES),
        "contract_id",
        PRICE,
        F.round(col("overage_credits") * col(PRICE))
        .cast("bigint")
        .alias("amount_cents"),
    )


def _distinct_daily_usage(usage: DataFrame) -> DataFrame:
    return daily_usage(usage.select(*LOG_COLUMNS).distinct())


def _months_over_allowance(tables: Tables, usage: DataFrame) -> DataFrame:
    """Return used, included and overage credits as decimals for each account and month with overage.

    ``priced_on`` is the month's last day covered by a contract.
    """
    intervals = materialize_if_large(
        filter_known_accounts(entitlement_intervals(tables.contracts), tables.accounts)
    )
    daily = as_of_join(
        _distinct_daily_usage(usage),
        intervals.withColumnRenamed("valid_from", "date"),
        "valid_to",
    )
    monthly_usage = (
        daily.filter(col("date") <= col("valid_to"))
        .groupBy("account_id", trunc("date", "month").alias("month_start"))
        .agg(F.round(F.sum(exact("credits")), 2).alias("used_credits"))
        .filter(col("used_credits") > 0)
    )
    month_end = last_day("month_start")
    overlap_start = greatest("valid_from", "month_start")
    overlap_end = least("valid_to", month_end)
    credit_days = F.sum(
        col("monthly_credits").cast("decimal(19,0)")
        * (datediff(overlap_end, overlap_start) + 1)
    )
    return (
        join_on(
            monthly_usage,
            intervals,
            ["account_id"],
            "inner",
            overlap_start <= overlap_end,
        )
        .groupBy(*_LINE, "used_credits")
        .agg(
            F.round(credit_days / day(month_end), 2).alias("included_credits"),
            F.max(overlap_end).alias("priced_on"),
        )
        .withColumn("overage_credits", col("used_credits") - col("included_credits"))
        .filter(col("overage_credits") > 0)
    )


def _term_bounds(contracts: DataFrame) -> DataFrame:
    """Return the largest ``starting`` and largest ``ending`` contract per account id and date."""
    contract = sort_struct(order_by_amount_desc(), ["contract_id", "start_date"])
    bounds = contracts.filter(is_valid_contract()).withColumn(
        "date", explode(array("start_date", "end_date"))
    )
    return bounds.groupBy("account_id", "date").agg(
        F.min(when(col("date") == col("start_date"), contract)).alias("starting"),
        F.min(when(col("date") == col("end_date"), contract)).alias("ending"),
    )
