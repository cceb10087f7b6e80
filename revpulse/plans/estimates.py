"""Approximate usage statistics across all accounts, computed from mergeable sketches and partial aggregates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    percentile_approx,
    trunc,
    xxhash64,
)

from revpulse.functions.dates import in_year, year_bounds
from revpulse.operators.frames import dates_between, pad_empty_groups
from revpulse.operators.joins import filter_known_accounts
from revpulse.operators.usage import (
    daily_usage,
    drop_null_keys,
    day_masks,
    explode_day_masks,
)
from revpulse.policy import YEAR
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import CREDITS

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a percentile estimate is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_accounts(
    spark: SparkSession, source: Source, *, year: int = YEAR
) -> DataFrame:
    """Estimate the daily, trailing 30-day and trailing 90-day active account counts for each day of a year.

    The logs are scanned once and reduced to a few active-day bitmasks per account before the shuffle. The bitmasks
    populate one HyperLogLog sketch per day, and each trailing window is a union of daily sketches.
    """
    tables = resolve_tables(spark, source)
    year_start, year_end = year_bounds(year)
    lookback_start = year_start - timedelta(days=89)
    usage_df = tables.usage.filter(
        col("date").between(lookback_start, year_end) & (col(CREDITS) > 0)
    )
    masks_df = filter_known_accounts(
        day_masks(usage_df, lookback_start), tables.accounts
    )
    # Hash the ids because sketches ignore empty strings.
    hashed_ids_df = explode_day_masks(masks_df, lookback_start).select(
        "date", xxhash64("account_id").alias("member")
    )
    grouped_by_date = pad_empty_groups(
        hashed_ids_df, date=dates_between(lookback_start, year_end)
    ).groupBy("date")
    sketches_df = grouped_by_date.agg(
        hll_sketch_agg("member", _SKETCH_BITS).alias("day")
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    date_window = Window.orderBy("date")
    sketches_df = sketches_df.withColumn(
        "month", hll_union_agg("day").over(date_window.rowsBetween(-29, 0))
    )
    prior_60d_sketch = hll_union(
        lag("month", 30).over(date_window), lag("month", 60).over(date_window)
    )
    metric_sketches = {
        "active_1d": "day",
        "active_30d": "month",
        "active_90d": hll_union("month", prior_60d_sketch),
    }
    estimates = (
        hll_sketch_estimate(sketch).alias(name)
        for name, sketch in metric_sketches.items()
    )
    return sketches_df.select("date", *estimates).filter(in_year(year))


def approx_usage_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of daily account usage by industry and month, as peer benchmarks."""
    tables = resolve_tables(spark, source)
    daily_df = daily_usage(tables.usage).join(
        tables.accounts.select("account_id", "industry"), "account_id"
    )
    estimates = percentile_approx(
        "credits", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return daily_df.groupBy(
        "industry", trunc("date", "month").alias("month_start")
    ).agg(
        count("*").alias("account_days"),
        *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )


def approx_heavy_accounts(
    spark: SparkSession, source: Source, *, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: account ids that produce at least ``min_share`` of a quarter's logs.

    Callers may treat the counts as estimates. They are in fact exact, because partial aggregation reduces a
    hot key to a single counter per task before the shuffle.
    """
    quarter_start = trunc("date", "quarter").alias("quarter_start")
    logs_df = drop_null_keys(resolve_tables(spark, source).usage)
    counts_df = logs_df.groupBy(quarter_start, "account_id").agg(
        count("*").alias("estimated_logs")
    )
    # The totals have one row per calendar quarter, so they are small enough to broadcast.
    totals_df = counts_df.groupBy("quarter_start").agg(
        F.sum("estimated_logs").alias("quarter_logs")
    )
    joined_df = counts_df.join(broadcast(totals_df), "quarter_start")
    return joined_df.filter(col("estimated_logs") / col("quarter_logs") >= min_share)
