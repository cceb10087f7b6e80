"""Join raw fact rows, whose keys may be heavily skewed, to a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from revpulse.functions.basics import fill_null
from revpulse.sources.scratch import materialize
from revpulse.sources.sizes import is_small

# A hot key gets one salt per ROWS_PER_SALT rows, up to MAX_SALTS.
ROWS_PER_SALT = 100_000
MAX_SALTS = 65_536

# Maximum number of hot keys to broadcast. Keys beyond this limit are joined without salting.
MAX_HOT_KEYS = 100_000

# Expected number of sampled rows per salt bucket when estimating key sizes.
_SAMPLE_PER_SALT = 20


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware inner, left, semi or anti join that never sends all rows of a hot key to one task.

    The lookup is broadcast if its sources are small, or if it is small once materialized. Otherwise both
    sides are shuffled and the hot keys are salted. The sides must not share column names other than
    ``keys``; ``where`` is an additional join condition. If the fact row counts per key are already known,
    pass them as ``key_sizes`` (the key columns followed by the count) to skip the sampling pass.
    """
    if not is_small(lookup):
        if is_small(facts):
            return join_on(facts, lookup, keys, how, where)
        lookup = materialize(lookup)
        if not is_small(lookup):
            sizes = (
                _estimated_sizes(facts, keys, rows_per_salt)
                if key_sizes is None
                else key_sizes
            )
            return _salted_join(
                facts,
                lookup,
                keys,
                how,
                where,
                _hot_keys(sizes.toDF(*keys, "_rows"), rows_per_salt),
            )
    return join_on(facts, broadcast(lookup), keys, how, where)


def filter_by_keys(facts: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the rows whose ``key`` is in ``keys_df``, which should have few rows per key."""
    return lookup_join(facts, keys_df.select(key), [key], "left_semi")


def filter_known_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows whose account exists. Expects input already reduced to a few rows per account and day."""
    return df.join(accounts.select("account_id"), "account_id", "left_semi")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, with an optional extra condition and optional null-safe key matching."""
    aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(col(key), col(alias)) for key, alias in aliases.items()]
    conditions = [
        lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs for lhs, rhs in key_pairs
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
    hot_keys: DataFrame,
) -> DataFrame:
    hot_df = broadcast(materialize(hot_keys))
    salts = fill_null("_salts", 1)
    # Salting by input partition also spreads duplicate rows, and is deterministic across task retries.
    salted = join_on(facts, hot_df, keys, "left", match_nulls=True).withColumn(
        "_salt", spark_partition_id() % salts
    )
    replicated = join_on(lookup, hot_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), salts - 1))
    )
    return join_on(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how, where
    ).drop("_salt")


def _hot_keys(key_sizes: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return the hot keys, including null keys, with their salt count in ``_salts``."""
    salts = least(ceil(col("_rows") / rows_per_salt), lit(MAX_SALTS)).cast("int")
    hot_keys = (
        key_sizes.withColumn("_salts", salts).filter(col("_salts") > 1).drop("_rows")
    )
    return hot_keys.orderBy(desc("_salts")).limit(MAX_HOT_KEYS)


def _estimated_sizes(
    facts: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Estimate row counts per key from a sample. The estimate affects only partitioning, never the join result."""
    fraction = min(1.0, _SAMPLE_PER_SALT / rows_per_salt)
    return (
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*") / fraction)
    )
