"""Running totals in a stored table, to which each micro-batch is added exactly once."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnull,
    lit,
    trunc,
    unix_date,
)

from revpulse.functions.amounts import credit_total
from revpulse.operators.frames import union_by_name
from revpulse.operators.joins import join_on
from revpulse.sources.scratch import cached
from revpulse.sources.stored import StoredTable

MONTH = "month_start"


def open_monthly_table(
    spark: SparkSession, path: str, key: Sequence[str] = ()
) -> StoredTable:
    """Open a stored table partitioned by month."""
    return StoredTable(spark, path, key, partition=MONTH)


def with_month(rows: DataFrame, day: str = "date") -> DataFrame:
    """Add the partition column of a monthly table."""
    return rows.withColumn(MONTH, trunc(day, "month"))


def get_distinct_months(rows: DataFrame) -> list[str | None]:
    """Return the distinct months in ``rows``. Cardinality is low, so they are safe to collect."""
    return [
        month
        for (month,) in rows.select(col(MONTH).cast("string")).distinct().collect()
    ]


def read_matching_dates(table: StoredTable, rows: DataFrame) -> DataFrame:
    """Read the rows of a monthly table whose ``date`` appears in ``rows``, using null-safe matching.

    The distinct dates are few enough to collect. They are used for partition pruning and predicate pushdown.
    """
    date_months = (
        with_month(rows)
        .select(unix_date("date"), col(MONTH).cast("string"))
        .distinct()
        .collect()
    )
    dates = [date_from_unix_date(lit(day)) for day, _ in date_months if day is not None]
    date_filter = col("date").isin(dates) | (
        isnull("date") & (len(dates) < len(date_months))
    )
    return table.read({month for _, month in date_months}).filter(date_filter)


def append_days(
    table: StoredTable, rows: DataFrame, batch_id: int | None = None, day: str = "date"
) -> None:
    """Append to a monthly table, sorting by date so that date-filtered reads benefit from data skipping."""
    table.append(with_month(rows, day).sortWithinPartitions(MONTH, day), batch_id)


def upsert_totals(
    table: StoredTable,
    increments: DataFrame,
    batch_id: int | None = None,
    maxima: Collection[str] = (),
) -> None:
    """Add ``increments`` (one row per key) to the stored totals, upserting only the affected keys.

    Columns in ``maxima`` are merged with max instead of sum. Other double columns are summed with ``credit_total``.
    """
    if batch_id is not None and table.has_batch(batch_id):
        return
    if not table.exists():
        table.upsert(increments, batch_id=batch_id)
        return
    keys = [
        name for name in increments.columns if name in (*table.key, table.partition)
    ]
    agg_funcs = {
        name: credit_total if dtype == "double" else F.sum
        for name, dtype in increments.dtypes
        if name not in keys
    }
    agg_exprs = [
        func(name).alias(name)
        for name, func in (agg_funcs | dict.fromkeys(maxima, F.max)).items()
    ]
    with cached(increments):
        existing = table.read(
            get_distinct_months(increments) if table.partition else None
        )
        matched = join_on(
            existing,
            increments.select(*table.key),
            table.key,
            "left_semi",
            match_nulls=True,
        )
        table.upsert(
            union_by_name(increments, matched).groupBy(*keys).agg(*agg_exprs),
            batch_id=batch_id,
        )
