"""Look up a contract's overage price, charged for credits beyond its allowance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, last, lit, max_by, when

from revpulse.operators.frames import union_by_name
from revpulse.operators.timeline import cumulative_rows

PRICE = "cents_per_credit"


def with_price(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``cents_per_credit`` for each row's ``contract_id`` as of ``priced_on``, or null if no price applies.

    Uses the latest rate starting on or before that date, breaking ties by the last one entered (highest ``rate_id``).
    Undated, null and negative prices are ignored. Assumes few input rows per account and calendar day.
    """
    valid_rates = rates.dropna(subset=["contract_id", "valid_from"]).filter(
        col(PRICE) >= 0
    )
    prices = valid_rates.groupBy("contract_id", col("valid_from").alias("priced_on"))
    timeline = union_by_name(
        df.withColumn("_asks", lit(True)),
        prices.agg(max_by(PRICE, "rate_id").alias(PRICE)),
    )
    # Partition rows without a contract by account, so that null keys do not all land in one task.
    window = Window.partitionBy(
        "contract_id", when(isnull("contract_id"), col("account_id"))
    )
    effective_price = last(PRICE, ignorenulls=True).over(
        cumulative_rows(window.orderBy("priced_on", "_asks"))
    )
    return timeline.withColumn(PRICE, effective_price).filter("_asks").drop("_asks")
