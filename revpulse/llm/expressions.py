"""Building blocks for operators written as SQL expressions."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once. Existing columns with the same names are overwritten."""
    temp_col = f"_{uuid.uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct)
    return temp_df.withColumns(
        {
            name: temp_df[temp_col][name]
            for name in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on each use in a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Uses a Hillis-Steele scan, doubling the offset at each step, because appending one element at a time is quadratic.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array.cast("array<int>"), scan_step)

    return let(values, scan)
