"""Column profiles for comparing two copies of a table without joining them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    length,
    lit,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField

from revpulse.functions.basics import case_when, fill_null
from revpulse.operators.frames import union_by_name, pad_empty_groups


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, distinct count and a control ``total`` per table and column.

    The total sums numbers by value, strings by length and dates by days since the Unix epoch.
    """
    counts = union_by_name(
        *(
            _value_counts(df).withColumn("table_name", lit(name))
            for name, df in tables.items()
        )
    )
    row_count = col("rows")
    magnitude = col("magnitude")
    return counts.groupBy("table_name", "column_name").agg(
        fill_null(F.sum(row_count), 0).alias("row_count"),
        fill_null(F.sum(when(magnitude.isNull(), row_count)), 0).alias("null_count"),
        count(magnitude).alias("distinct_count"),
        fill_null(F.sum(row_count * magnitude), 0.0).alias("total"),
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return the ``magnitude`` and count (``rows``) of each distinct value in each column, using a single scan."""
    columns = df.columns
    counts = df.groupingSets([[name] for name in columns], *columns).agg(
        case_when((grouping(name) == 0, name) for name in columns).alias("column_name"),
        count("*").alias("rows"),
    )
    magnitude = coalesce(*map(_magnitude, df.schema))
    return pad_empty_groups(
        counts.select("column_name", "rows", magnitude.alias("magnitude")),
        column_name=columns,
    )


def _magnitude(field: StructField) -> Column:
    to_numeric = {StringType(): length, DateType(): unix_date}.get(field.dataType, col)
    return to_numeric(field.name).cast("double")
