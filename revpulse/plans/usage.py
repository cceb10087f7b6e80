"""Usage time series and rollups. Duplicate and negative logs are included, and sums ignore null credits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    month,
    sequence,
    when,
)

from revpulse.functions.amounts import credit_total, ratio
from revpulse.functions.dates import year_bounds
from revpulse.operators.frames import union_by_name
from revpulse.operators.timeline import by_account, days_around
from revpulse.operators.usage import daily_usage, drop_null_keys
from revpulse.policy import YEAR
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import CREDITS


def monthly_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage by account id and calendar month, with each month's share of the account's annual credits."""
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    active_days = expr("bit_count(bit_or(shiftleft(1L, dayofmonth(date))))").cast(
        "bigint"
    )
    monthly_totals = (
        drop_null_keys(resolve_tables(spark, source).usage)
        .groupBy(
            "account_id", F.year("date").alias("year"), month("date").alias("month")
        )
        .agg(
            count("*").alias("logs"),
            active_days.alias("active_days"),
            credit_total().alias("credits"),
        )
    )
    annual_credits = credit_total(
        "credits", over=Window.partitionBy("account_id", "year")
    )
    return monthly_totals.withColumn("share_of_year", ratio("credits", annual_credits))


def daily_usage_spine(
    spark: SparkSession, source: Source, *, year: int = YEAR
) -> DataFrame:
    """Build a zero-filled daily usage series for every account, including the days since its last log.

    Only dates with logs are shuffled and sorted. The missing dates are generated in the final step.
    """
    tables = resolve_tables(spark, source)
    first_day, last_day = year_bounds(year)
    # Seed each series by clamping earlier logs and the account's own row to the day before the year starts.
    clamped_date = greatest("date", lit(first_day - timedelta(days=1))).alias("slot")
    logs = (
        drop_null_keys(tables.usage)
        .filter(col("date") <= last_day)
        .select("account_id", "date", CREDITS)
    )
    daily_totals = (
        union_by_name(
            logs, tables.accounts.select("account_id", lit(True).alias("known"))
        )
        .groupBy("account_id", clamped_date)
        .agg(
            count("date").alias("logs"),
            credit_total().alias("credits"),
            F.max("date").alias("logged_on"),
            F.max("known").alias("known"),
        )
    )
    account_window = by_account("slot")
    date_ranges = daily_totals.withColumns(
        {
            "known": F.max("known").over(account_window),
            "since": greatest("slot", lit(first_day)),
            "until": least(
                date_sub(lead("slot").over(account_window), 1), lit(last_day)
            ),
        }
    ).filter(col("known") & (col("since") <= col("until")))
    has_logs = col("date") == col("logged_on")
    return date_ranges.withColumn("date", explode(sequence("since", "until"))).select(
        "account_id",
        "date",
        when(has_logs, col("logs")).otherwise(0).alias("logs"),
        when(has_logs, col("credits")).otherwise(0.0).alias("credits"),
        datediff("date", "logged_on").alias("days_since_log"),
    )


def rolling_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling credit totals over 30 and 90 calendar days for each account id and date with usage."""
    sums = (
        credit_total("credits", over=days_around(1 - days, 0)).alias(f"credits_{days}d")
        for days in (30, 90)
    )
    return daily_usage(resolve_tables(spark, source).usage).select(
        "account_id", "date", "credits", *sums
    )
