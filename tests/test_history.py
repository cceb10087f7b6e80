"""Tests that an incoming batch is matched against a large history table without shuffling the whole table."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, md5, sequence

from revpulse.operators.history import find_new_records, bloom_filter_semi_join
from revpulse.sources.scratch import materialize
from tests.comparison import get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")

STORED_ROW_COUNT = 200_000


def logs(spark, start: int, end: int) -> DataFrame:
    """Generate logs with hashed IDs so that a range filter on log_id cannot isolate a batch."""
    return spark.range(start, end).select(
        "id", md5(col("id").cast("string")).alias("log_id")
    )


def count_shuffled_rows(plan) -> int:
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a stored log table in which a third of the rows are duplicates of the last log."""
    path = str(tmp_path_factory.mktemp("history") / "logs")
    duplicates_df = logs(spark, STORED_ROW_COUNT - 1, STORED_ROW_COUNT).select(
        "*", explode(sequence(lit(1), lit(STORED_ROW_COUNT // 2)))
    )
    logs(spark, 0, STORED_ROW_COUNT).union(
        duplicates_df.select("id", "log_id")
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_small_batch_shuffles_few_stored_ids(spark, configure, stored):
    configure("spark.sql.adaptive.enabled", "false")
    original_threshold = spark.conf.get(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    )
    keys_df = materialize(
        logs(spark, STORED_ROW_COUNT - 500, STORED_ROW_COUNT + 500).select("log_id")
    )
    matched_df = bloom_filter_semi_join(stored.select("log_id").distinct(), keys_df)
    assert len(matched_df.collect()) == 500
    assert (
        1500
        <= count_shuffled_rows(matched_df._jdf.queryExecution().executedPlan())
        < 0.01 * STORED_ROW_COUNT
    )
    assert (
        spark.conf.get(
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
        )
        == original_threshold
    )


@pytest.mark.parametrize(("most_keys", "filtered"), [(1000, True), (999, False)])
def test_result_is_unchanged_above_bloom_filter_size_limit(
    spark, configure, stored, most_keys, filtered
):
    configure("spark.sql.optimizer.runtime.bloomFilter.maxNumItems", str(most_keys))
    incoming_df = logs(spark, STORED_ROW_COUNT - 500, STORED_ROW_COUNT + 500)
    matched_df = bloom_filter_semi_join(
        stored, materialize(incoming_df.select("log_id"))
    )
    materialize(matched_df)
    assert (
        "might_contain" in get_physical_plan(matched_df).partition("Initial Plan")[0]
    ) == filtered
    assert rows(find_new_records(incoming_df, stored, "log_id"), "id") == [
        (STORED_ROW_COUNT + i,) for i in range(500)
    ]


def test_empty_batch_has_no_new_records(spark, stored):
    assert find_new_records(logs(spark, 0, 0), stored, "log_id").isEmpty()
