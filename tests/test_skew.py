"""Tests that skew-aware operators spread hot keys across tasks and match the standard operators' results."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    row_number,
    spark_partition_id,
    xxhash64,
)

from revpulse.operators import periods
from revpulse.operators.joins import lookup_join
from revpulse.operators.ranking import with_row_number, sorted_rows, top_per_group
from revpulse.sources.scratch import materialize
from revpulse.sources.sizes import is_small
from revpulse.sources.tables import ParquetTables
from tests.comparison import get_physical_plan, rows


@pytest.fixture
def facts(spark):
    """Return 9,000 rows in 24 partitions: a third with one hot key, a third with null keys, the rest evenly spread."""
    key = expr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END"
    )
    return spark.range(9000, numPartitions=24).select("id", key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(200).selectExpr(
        "if(id < 2, 'hot', string(id)) AS key", "id AS value"
    )


@pytest.fixture
def uncoalesced(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted_df = lookup_join(facts, lookup, ["key"], how, rows_per_salt=100)
    assert rows(salted_df) == rows(facts.join(lookup, "key", how), *salted_df.columns)


@pytest.mark.usefixtures("without_broadcasts", "uncoalesced")
def test_salting_distributes_duplicate_rows_and_null_keys(facts, lookup):
    duplicates_df = facts.select("key")
    assert get_largest_task_share(duplicates_df.join(lookup, "key", "left")) > 0.45
    assert (
        get_largest_task_share(
            lookup_join(duplicates_df, lookup, ["key"], "left", rows_per_salt=100)
        )
        < 0.25
    )


def test_lookup_is_broadcast_when_measured_size_is_below_threshold(
    spark, medium, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    usage_df = ParquetTables(spark, medium).usage
    account_ids_df = usage_df.select("account_id").distinct()
    assert not is_small(account_ids_df)
    assert not is_small(materialize(usage_df))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(usage_df, account_ids_df, ["account_id"], "left_semi")
    )


@pytest.mark.usefixtures("without_broadcasts", "uncoalesced")
@pytest.mark.parametrize("by", [[], ["key"]])
def test_distributed_row_number_matches_window_function(facts, by):
    hashed_df = facts.dropna().withColumn("draw", xxhash64("id"))
    expected_df = hashed_df.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy("draw"))
    )
    assert rows(with_row_number(hashed_df, ["draw"], by)) == rows(expected_df)


def test_top_per_group_matches_window_function(facts):
    order = [desc(col("id") % 7), asc("id")]
    window = Window.partitionBy("key")
    ranked_df = facts.select(
        "*",
        count("*").over(window),
        row_number().over(window.orderBy(*order)).alias("position"),
    )
    assert rows(top_per_group(facts, "key", order, 2, row_id="id")) == rows(
        ranked_df.filter("position <= 2")
    )


@pytest.mark.usefixtures("uncoalesced")
def test_sort_splits_equal_keys_across_partitions(facts):
    sorted_df = materialize(sorted_rows(facts.dropna().select("key"), "key"))
    keys = [key for (key,) in sorted_df.collect()]
    assert keys == sorted(keys)
    assert get_largest_task_share(sorted_df) < 0.25


@pytest.mark.usefixtures("without_broadcasts", "uncoalesced")
def test_contract_terms_of_skewed_account_are_sorted_across_tasks(spark):
    contracts_df = spark.range(100_000).selectExpr(
        "string(id) AS contract_id",
        "'HOT' AS account_id",
        "date_add(DATE '2024-01-01', int(id % 400)) AS start_date",
        "date_add(DATE '2026-01-01', int(id / 400)) AS end_date",
        "1D AS annual_commit_dollars",
    )
    assert (
        get_largest_task_share(periods._terms_with_base_contract(contracts_df)) < 0.25
    )
    assert rows(
        periods.expansions(contracts_df).groupBy("base_contract_id").count()
    ) == [("0", 99_999)]
