"""General DataFrame helpers: exploding rows by parameter values, unioning DataFrames and padding empty groups."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from revpulse.functions.basics import fill_null

# Parameter values: a short list, or an array expression such as a date sequence.
Values = Sequence[Any] | Column


def dates_between(start_date: date, end_date: date, step_days: int = 1) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date`` inclusive, for :func:`explode_values`."""
    return sequence(lit(start_date), lit(end_date), lit(timedelta(days=step_days)))


def explode_values(df: DataFrame, col_name: str, values: Values) -> DataFrame:
    """Repeat each row once per parameter value, so that all values are processed in a single pass."""
    if not isinstance(values, Column):
        if len(values) == 1:
            return df.withColumn(col_name, lit(values[0]))
        values = lit(list(values))
    return df.withColumn(col_name, explode(values))


def aggregate_by_account_and_anchor(
    df: DataFrame, anchors: Sequence[date], *aggregates: Column
) -> DataFrame:
    """Aggregate rows by ``account_id`` and ``anchor_date``."""
    if len(anchors) > 1:
        return df.groupBy("account_id", "anchor_date").agg(*aggregates)
    # Grouping by account alone leaves the result already partitioned for downstream joins.
    return df.groupBy("account_id").agg(
        lit(anchors[0]).alias("anchor_date"), *aggregates
    )


def parameter_grid(spark: SparkSession, **dimensions: Values) -> DataFrame:
    """Return one row for each combination of parameter values."""
    df = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        df = explode_values(df, name, values)
    return df.drop("id")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pad_empty_groups(df: DataFrame, **dimensions: Values) -> DataFrame:
    """Add a null-filled row per combination of dimension values, so that grouping also returns empty groups."""
    return union_by_name(df, parameter_grid(df.sparkSession, **dimensions))


def sum_by_account(*dfs: DataFrame) -> DataFrame:
    """Sum the inputs' numeric columns per ``account_id`` with one shuffle and no join. Null ids form one group."""
    combined_df = union_by_name(*dfs)
    metric_cols = [name for name in combined_df.columns if name != "account_id"]
    return combined_df.groupBy("account_id").agg(
        *(fill_null(F.sum(name), 0).alias(name) for name in metric_cols)
    )
