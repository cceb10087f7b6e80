"""Look up an incoming batch's keys in a much larger stored table without shuffling that table.

Keys that fit the broadcast threshold are broadcast. Larger key sets use a Bloom filter of two bytes per key, which
Spark applies during the table scan so that few non-matching rows are shuffled. Both sides are fully shuffled only
when the key count exceeds the session's ``spark.sql.optimizer.runtime.bloomFilter.maxNumItems``.
"""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from revpulse.session import changed_settings
from revpulse.sources.scratch import materialize, materialize_if_large
from revpulse.sources.sizes import is_small

_BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter"

# Gives a false positive rate of about 1 in 2,000.
_BITS_PER_KEY = 16


def find_new_records(
    incoming_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming records that are not yet stored. Expects one incoming row per ``key``."""
    return incoming_df.join(
        find_stored_matches(stored_df.select(key).distinct(), incoming_df, key),
        key,
        "left_anti",
    )


def find_stored_matches(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose ``key`` is in the incoming batch. Assumes few rows per key on both sides."""
    keys_df = materialize_if_large(incoming_df.select(key))
    if is_small(keys_df):
        return stored_df.join(broadcast(keys_df), key, "left_semi")
    return materialize(bloom_filter_semi_join(stored_df, keys_df))


def bloom_filter_semi_join(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join against a single stored or materialized key column, using a runtime Bloom filter.

    Spark only builds the Bloom filter from a filtered scan, hence the key range predicate, which also enables file
    skipping on the stored table. Any DataFrame derived from the result is replanned without the Bloom filter.
    """
    spark, (key,) = stored_df.sparkSession, keys_df.columns
    key_count, min_key, max_key = keys_df.agg(
        count(key), F.min(key), F.max(key)
    ).first()
    in_range = col(key).between(min_key, max_key)
    matched_df = stored_df.filter(in_range).join(
        keys_df.filter(in_range), key, "left_semi"
    )
    if 0 < key_count <= int(spark.conf.get(f"{_BLOOM_FILTER}.maxNumItems")):
        # The key count determines the filter size, so bypass Spark's size estimate thresholds for both sides.
        bloom_conf = {
            "enabled": "true",
            "applicationSideScanSizeThreshold": 0,
            "creationSideThreshold": sys.maxsize,
            "expectedNumItems": key_count,
            "numBits": key_count * _BITS_PER_KEY,
        }
        with changed_settings(
            spark,
            {f"{_BLOOM_FILTER}.{name}": value for name, value in bloom_conf.items()},
        ):
            matched_df._jdf.queryExecution().optimizedPlan()
    return matched_df
