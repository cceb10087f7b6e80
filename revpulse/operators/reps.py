"""Join accounts to their reps and filter the portfolio by the rep's region and segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from revpulse.operators.joins import lookup_join
from revpulse.vocabulary import ALL


def with_rep(accounts: DataFrame, reps: DataFrame) -> DataFrame:
    """Add ``csm_id``, ``name``, ``region`` and ``segment``, which are null if ``rep_id`` has no exact match."""
    return lookup_join(
        accounts, reps.withColumn("rep_id", col("csm_id")), ["rep_id"], "left"
    )


def matches_choice(col_name: str, filter_value: str | Column) -> Column:
    """Check whether a column matches a filter value. ``All`` matches everything, including nulls."""
    filter_value = lit(filter_value)
    return (filter_value == ALL) | (col(col_name) == filter_value)


def accounts_in_slice(
    accounts: DataFrame, reps: DataFrame, region: str = ALL, segment: str = ALL
) -> DataFrame:
    """Return the accounts in the given region and segment, joined to their reps."""
    return with_rep(accounts, reps).filter(
        matches_choice("region", region) & matches_choice("segment", segment)
    )
