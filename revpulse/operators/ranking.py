"""First-row, top-N and row-number operations that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from revpulse.functions.basics import ColumnOrName, column
from revpulse.sources.scratch import materialize
from revpulse.sources.sizes import is_small, get_shuffle_partitions


def nulls_last(value: ColumnOrName) -> list[Column]:
    """Return sort keys for :func:`sort_struct` that order by ``value`` ascending, with nulls last."""
    value = column(value)
    return [value.isNull(), value]


def sort_struct(order_by: Sequence[Column], fields: Sequence[str]) -> Column:
    """Build a struct that sorts by the ``order_by`` keys and holds ``fields`` as its payload."""
    return struct(
        *(key.alias(f"_order{index}") for index, key in enumerate(order_by)), *fields
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    fields: Sequence[str],
) -> DataFrame:
    """Return ``fields`` from each key's first row by ``order_by``, using partial aggregation before the shuffle."""
    first_rows = df.groupBy(*keys).agg(
        F.min(sort_struct(order_by, fields)).alias("_first")
    )
    return first_rows.select(*keys, *(f"_first.{name}" for name in fields))


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int, row_id: str
) -> DataFrame:
    """Return each group's top ``limit`` rows, with their ``position`` and the ``group_size`` before the limit.

    Each group is salted into as many buckets as there are shuffle partitions. Only each bucket's top rows are reranked.
    """
    bucket_window = Window.partitionBy(group_col, "_heat")
    candidates = (
        df.withColumn(
            "_heat",
            pmod(xxhash64(row_id), lit(get_shuffle_partitions(df.sparkSession))),
        )
        .withColumn("_heat_size", count("*").over(bucket_window))
        .withColumn("_place", row_number().over(bucket_window.orderBy(*order_by)))
        .filter(col("_place") <= limit)
    )
    group_window = Window.partitionBy(group_col)
    return (
        candidates.withColumn(
            "group_size",
            F.sum(when(col("_place") == 1, col("_heat_size"))).over(group_window),
        )
        .withColumn("position", row_number().over(group_window.orderBy(*order_by)))
        .filter(col("position") <= limit)
        .drop("_heat", "_heat_size", "_place")
    )


def sorted_rows(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort with the partition id as a tiebreaker, so that skewed sort keys can be split across tasks."""
    return df.orderBy(*order_by, spark_partition_id())


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position``, ordered by ``order_by`` within each ``by`` group, for groups of any size.

    Large inputs are sorted across tasks and materialized. Each partition's row numbers are then offset by
    the group's row count in the preceding partitions. ``by`` columns must not be null.
    """
    if is_small(df):
        return df.withColumn(
            "position",
            row_number()
            .over(Window.partitionBy(*by).orderBy(*order_by))
            .cast("bigint"),
        )
    index_cols = {
        "_slice": spark_partition_id(),
        "_index": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*by, *order_by).withColumns(index_cols))
    partition_stats = sorted_df.groupBy(*by, "_slice").agg(
        count("*").alias("_rows"), F.min("_index").alias("_first")
    )
    rows_before = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_slice")) - col(
        "_rows"
    )
    offsets = partition_stats.select(
        *by, "_slice", (rows_before - col("_first") + 1).alias("_shift")
    )
    return sorted_df.join(offsets, [*by, "_slice"]).select(
        *df.columns, (col("_index") + col("_shift")).alias("position")
    )
