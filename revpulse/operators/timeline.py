"""As-of joins and windowed lookups over an account's timeline.

Both inputs of each lookup have at most one row per ``account_id`` and non-null ``date``. They are unioned
and scanned in date order, so the work is linear and a window holds at most two rows per calendar day.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_first, col, last, lit, unix_date

from revpulse.functions.amounts import credit_total
from revpulse.functions.basics import ColumnOrName
from revpulse.operators.frames import union_by_name
from revpulse.sources.sizes import spread


def by_account(*order_by: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by account, optionally ordered by the given columns."""
    window = Window.partitionBy("account_id")
    return window.orderBy(*order_by) if order_by else window


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def days_around(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-account range window from ``start_offset`` to ``end_offset`` days after the current row's date."""
    return by_account(unix_date("date")).rangeBetween(start_offset, end_offset)


def as_of_join(df: DataFrame, changes: DataFrame, value_col: str) -> DataFrame:
    """Add ``value_col`` to each row of ``df``, taken from the account's latest change on or before the row's date."""
    timeline = union_by_name(
        df.withColumn("_asks", lit(True)),
        changes.select("account_id", "date", value_col),
    )
    latest = last(value_col, ignorenulls=True).over(
        cumulative_rows(by_account("date", asc_nulls_first("_asks")))
    )
    return timeline.withColumn(value_col, latest).filter("_asks").drop("_asks")


def with_usage_around(
    df: DataFrame, daily_usage: DataFrame, day_ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Add one column per entry in ``day_ranges``, summing ``daily_usage`` credits from its start to its end offset.

    A day's credits may be split across a few partial sums.
    """
    usage = daily_usage.select("account_id", "date", col("credits").alias("_credits"))
    timeline = spread(
        union_by_name(df.withColumn("_asks", lit(True)), usage), "account_id"
    )
    sums = {
        name: credit_total("_credits", over=days_around(*offsets))
        for name, offsets in day_ranges.items()
    }
    return timeline.withColumns(sums).filter("_asks").drop("_asks", "_credits")
