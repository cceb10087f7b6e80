"""Usage log aggregations. Duplicate and negative rows are included, and null credits are ignored in sums."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from revpulse.functions.amounts import credit_total, exact
from revpulse.functions.dates import in_any_window, in_window
from revpulse.operators.frames import (
    explode_values,
    aggregate_by_account_and_anchor,
    union_by_name,
)
from revpulse.operators.joins import join_on
from revpulse.operators.timeline import by_account, days_around
from revpulse.sources.sizes import is_small, spread
from revpulse.vocabulary import CREDITS

MONTHS = range(1, 13)


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null account id or date."""
    return df.filter(col("account_id").isNotNull() & col("date").isNotNull())


def daily_usage(usage: DataFrame) -> DataFrame:
    """Aggregate ``logs`` and ``credits`` per account id and day."""
    totals = [count("*").alias("logs"), credit_total().alias("credits")]
    return drop_null_keys(usage).groupBy("account_id", "date").agg(*totals)


def daily_partial_sums(usage: DataFrame) -> DataFrame:
    """Compute partial sums of ``credits`` per account id, day and input partition.

    Most days have a single log, so map-side aggregation would keep nearly every row in memory. The rows are
    shuffled first instead, with the input partition id acting as a salt for skewed days.
    """
    keys = ["account_id", "date", "reader"]
    logs = (
        drop_null_keys(usage)
        .select("account_id", "date", CREDITS)
        .withColumn("reader", spark_partition_id())
    )
    return (
        spread(logs, *keys)
        .groupBy(*keys)
        .agg(credit_total().alias("credits"))
        .drop("reader")
    )


def daily_partial_sums_within(usage: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute :func:`daily_partial_sums` between each account's ``first_day`` and ``last_day``.

    ``periods`` must have one row per account.
    """
    in_period = col("date").between(col("first_day"), col("last_day"))
    if is_small(periods):
        return daily_partial_sums(
            join_on(usage, broadcast(periods), ["account_id"], "left_semi", in_period)
        )
    # Use an inner join: Spark would push a semi join below the shuffle that sizes its tasks.
    partial_sums = spread(daily_partial_sums(usage), "account_id")
    return join_on(partial_sums, periods, ["account_id"], "inner", in_period).select(
        *partial_sums.columns
    )


def day_masks(usage: DataFrame, first_day: date) -> DataFrame:
    """Encode the days with logs as one bit ``mask`` per account id and 64-day ``block``.

    ``usage`` must not contain dates before ``first_day``.
    """
    day_offsets = usage.select(
        "account_id", datediff("date", lit(first_day)).alias("day")
    )
    blocks = day_offsets.groupBy("account_id", expr("day - day % 64").alias("block"))
    return blocks.agg(expr("bit_or(shiftleft(1L, day % 64))").alias("mask"))


def explode_day_masks(masks: DataFrame, first_day: date) -> DataFrame:
    """Decode :func:`day_masks` into one ``account_id`` and ``date`` row per set bit."""
    days = masks.withColumn("bit", expr("explode(sequence(0, 63))")).filter(
        "getbit(mask, bit) = 1"
    )
    return days.select(
        "account_id", date_add(lit(first_day), col("block") + col("bit")).alias("date")
    )


def trailing_usage(
    usage: DataFrame, anchors: Sequence[date], days: int, *measures: Column
) -> DataFrame:
    """Aggregate ``credits`` and any extra measures per account id and ``anchor_date`` over the trailing window."""
    filtered_usage = usage.filter(in_any_window(min(anchors), max(anchors), days))
    windows = explode_values(filtered_usage, "anchor_date", anchors).filter(
        in_window(col("anchor_date"), days)
    )
    return aggregate_by_account_and_anchor(
        windows, anchors, credit_total().alias("credits"), *measures
    )


def usage_history(usage: DataFrame, anchors: Sequence[date], days: int) -> DataFrame:
    """Compute :func:`trailing_usage` for overlapping windows, shuffling each log once instead of once per window."""
    windows = (
        struct(
            lit(anchor).alias("anchor_date"),
            credit_total(where=in_window(anchor, days)).alias("credits"),
        )
        for anchor in anchors
    )
    grouped = usage.filter(in_any_window(min(anchors), max(anchors), days)).groupBy(
        "account_id"
    )
    return grouped.agg(array(*windows).alias("windows")).select(
        "account_id", inline("windows")
    )


def usage_to_date(
    usage: DataFrame, anchor: date, days: int, *measures: Column
) -> DataFrame:
    """Compute :func:`trailing_usage` for one anchor, with the extra measures covering all usage up to that date.

    ``logs`` counts the trailing window's rows and ``prior_credits`` sums the window before it.
    """
    in_current_window = in_window(anchor, days)
    in_prior_window = in_window(date_sub(lit(anchor), days), days)
    return aggregate_by_account_and_anchor(
        usage.filter(col("date") <= anchor),
        [anchor],
        count_if(in_current_window).alias("logs"),
        credit_total(where=in_current_window).alias("credits"),
        credit_total(where=in_prior_window).alias("prior_credits"),
        *measures,
    )


def last_two_windows(usage: DataFrame, anchor: date, days: int) -> DataFrame:
    """Compute :func:`usage_to_date`, reading only the trailing window and the one before it."""
    return usage_to_date(usage.filter(in_window(anchor, 2 * days)), anchor, days)


def last_used_on() -> Column:
    """Return an aggregate expression for the latest date of a log with positive credits."""
    return F.max(when(col(CREDITS) > 0, col("date"))).alias("last_used_on")


def credits_by_month(usage: DataFrame, year: int, *measures: Column) -> DataFrame:
    """Aggregate ``by_month`` (an array of the year's twelve monthly sums) and any extra measures per account id."""
    month = col("_month")
    monthly_sums = array(*(credit_total(where=month == number) for number in MONTHS))
    with_month = usage.withColumn(
        "_month", when(F.year("date") == year, F.month("date"))
    )
    return with_month.groupBy("account_id").agg(
        monthly_sums.alias("by_month"), *measures
    )


def with_window_deltas(
    events: DataFrame, daily: DataFrame, first_day: date, last_day: date, days: int
) -> DataFrame:
    """Union a date range's events with ``change`` deltas for ``daily`` credits entering and leaving the window.

    The running sum of the deltas gives an account's trailing total on any day of the range without a row per day.
    The deltas are decimals, so credits that leave the window cancel out exactly. The result is partitioned by
    account, and each day is exploded into its entry and exit rows only after that shuffle.
    """
    credits = daily.select(
        "account_id", col("date").alias("_used_on"), col("credits").alias("_used")
    )
    df = spread(union_by_name(events, credits), "account_id")
    delta = when(isnotnull("_used_on"), exact("_used"))
    entry_date = coalesce("date", greatest("_used_on", lit(first_day)))
    entry_delta = struct(entry_date.alias("date"), delta.alias("change"))
    exit_delta = struct(
        date_add("_used_on", days).alias("date"), (-delta).alias("change")
    )
    deltas = df.select(
        *events.drop("date").columns, inline(array(entry_delta, exit_delta))
    )
    return deltas.filter(col("date") <= last_day)


def sliding_windows(daily: DataFrame, days: int) -> DataFrame:
    """Aggregate ``logs`` and ``credits`` per account id and ``window_end`` for every non-empty window.

    Each day is forward-filled only up to the account's next day with logs, so a window is produced once
    rather than once per day it contains.
    """
    fill_end = least(
        date_add("date", days - 1), date_sub(lead("date").over(by_account("date")), 1)
    )
    intervals = daily.withColumn("until", fill_end).withColumnRenamed(
        "date", "logged_on"
    )
    filled = intervals.withColumn("date", explode(sequence("logged_on", "until")))
    is_log_date = col("date") == col("logged_on")
    window = days_around(1 - days, 0)
    logs = F.sum(when(is_log_date, col("logs"))).over(window).alias("logs")
    credits = credit_total("credits", is_log_date, over=window).alias("credits")
    return filled.select("account_id", col("date").alias("window_end"), logs, credits)
