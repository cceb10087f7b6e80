"""Streaming job that maintains current health ratings from the ratings feed."""

from pyspark.sql import DataFrame, SparkSession

from revpulse.operators.ratings import latest_ratings
from revpulse.sources.scratch import resolve_output_folder
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Source, resolve_tables
from revpulse.streaming.feeds import read_feed, run_stream


def stream_latest_pulse(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest rating for each account id. A late-arriving older rating does not overwrite it."""
    folder = resolve_output_folder(spark, output, "latest-pulse")
    current_ratings = StoredTable(spark, folder, key=["account_id"])
    ratings = read_feed(
        resolve_tables(spark, source), "account_health", files_per_batch
    )
    run_stream(
        latest_ratings(ratings),
        folder,
        lambda updates, _: current_ratings.upsert(updates),
        every,
    )
    return current_ratings.read()
