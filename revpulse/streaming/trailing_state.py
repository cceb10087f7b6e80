"""Trailing credits per account, kept in Spark's state store and advanced daily by event-time timers.

The state consists of intervals (``stays``): credits enter an account's window on the first day whose close they were
reported by, and leave it a fixed number of days after their usage date. Spark adds milliseconds of overhead for each
key passed to Python, so accounts are hashed into shards, and each shard's intervals are stored as one compressed Arrow
table. When the watermark passes the close of a day, the shard's timer fires, even without new logs, and the shard
emits its accounts' totals. A shard's state is removed once all of its intervals have expired.

Built-in functions cannot set timers, so this is the only place where the analytics run Python on the executors. Dates
are represented as days since the Unix epoch.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    greatest,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revpulse.functions.amounts import MILLION, to_millionths
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import SECONDS_PER_DAY, reported_epoch_seconds
from revpulse.vocabulary import CREDITS

# Pickle this module by value so that the executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A checkpoint can only be resumed with the number of shards that it was started with.
SHARDS = 1024

# Number of logs a task buffers before pre-aggregating and emitting them.
_CHUNK_ROWS = 1_000_000

_DAY_MILLIS = 1000 * SECONDS_PER_DAY
_INTERVAL_KEYS = ["account_id", "enters", "leaves"]
_SHARD_INPUT_SCHEMA = pa.schema({"shard": "int32", "stays": "binary", "sent": "int64"})
_STATE_SCHEMA = "first_open_day int, stays binary"
_TOTALS_SCHEMA = "account_id string, days array<int>, totals array<double>"


def compute_trailing_credits(
    logs: DataFrame, first_day: date, window_days: int, wait_days: int
) -> DataFrame:
    """Return a stream of ``account_id``, its sorted ``days``, and the trailing ``totals`` effective from each day.

    A micro-batch that closes days emits a row with a null account id, holding the first and last of those days (never
    before ``first_day``). It also emits a row for every account with a log in the window of any of those days.

    Late logs are never dropped: an out-of-order log counts toward the days that are still open.
    """
    first_open_day = date_sub(col("reported_at").cast("date"), wait_days)
    start_day = greatest("date", first_open_day, lit(first_day))
    end_day = date_add("date", window_days)
    intervals = logs.select(
        pmod(xxhash64("account_id"), lit(SHARDS)).cast("int").alias("shard"),
        when(start_day < end_day, col("account_id")).alias("account_id"),
        unix_date(start_day).alias("enters"),
        unix_date(end_day).alias("leaves"),
        to_millionths(fill_null(CREDITS, 0.0)).alias("amount"),
        reported_epoch_seconds().alias("sent"),
    )
    closer = _DayCloser((first_day - date(1970, 1, 1)).days, wait_days)
    return (
        intervals.mapInArrow(
            _preaggregate_partition, from_arrow_schema(_SHARD_INPUT_SCHEMA)
        )
        .withColumn("sent", timestamp_seconds("sent"))
        .withWatermark("sent", "0 seconds")
        .groupBy("shard")
        .applyInPandasWithState(
            closer.wake,
            _TOTALS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def _preaggregate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum logs by account and interval before the shuffle to limit skew from hot accounts.

    Only a final sentinel row with a null shard carries the event time (``sent``), so the watermark cannot drop data.
    """
    max_event_time, chunk, buffered_rows = 0, [], 0
    for batch in batches:
        max_event_time = max(max_event_time, pc.max(batch["sent"]).as_py() or 0)
        chunk.append(batch.filter(batch["account_id"].is_valid()))
        buffered_rows += len(chunk[-1])
        if buffered_rows >= _CHUNK_ROWS:
            yield _partition_by_shard(chunk)
            chunk, buffered_rows = [], 0
    if buffered_rows:
        yield _partition_by_shard(chunk)
    yield pa.RecordBatch.from_pylist([{"sent": max_event_time}], _SHARD_INPUT_SCHEMA)


def _partition_by_shard(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    sums = _aggregate_intervals(
        pa.Table.from_batches(chunk), ["shard", *_INTERVAL_KEYS]
    ).sort_by("shard")
    shards, offsets, sizes = np.unique(
        sums["shard"].to_numpy(), return_index=True, return_counts=True
    )
    intervals = sums.drop_columns("shard")
    payloads = [
        _serialize_intervals(intervals.slice(offset, size))
        for offset, size in zip(offsets, sizes, strict=True)
    ]
    return pa.record_batch(
        [shards, payloads, [None] * len(payloads)], schema=_SHARD_INPUT_SCHEMA
    )


@dataclass(frozen=True)
class _DayCloser:
    """State handler that closes each day from ``first_day`` onward, ``wait_days`` after it ends."""

    first_day: int
    wait_days: int

    def wake(
        self, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Process a key that has new rows or whose timer fired. The null-shard key tracks the first open day."""
        (shard,), payloads = key, [
            payload for batch in batches for payload in batch["stays"]
        ]
        last_closed = state.getCurrentWatermarkMs() // _DAY_MILLIS - self.wait_days - 1
        if pd.notna(shard):
            yield from self._advance(state, payloads, last_closed)
        elif days := self._newly_closed(state, last_closed):
            yield pd.DataFrame(
                {
                    "account_id": [None],
                    "days": [np.array(days, np.int32)],
                    "totals": [np.zeros(2)],
                }
            )

    def _newly_closed(self, state: GroupState, last_closed: int) -> list[int]:
        first_open = state.get[0] if state.exists else self.first_day
        next_open = max(first_open, last_closed + 1)
        state.update((next_open, None))
        self._wake_at_close(state, next_open)
        return [first_open, last_closed] if first_open <= last_closed else []

    def _advance(
        self, state: GroupState, payloads: list[bytes], last_closed: int
    ) -> list[pd.DataFrame]:
        """Merge new intervals into the state, evict expired ones, and return the totals for any closed days."""
        intervals = pa.concat_tables(
            map(
                _deserialize_intervals,
                [state.get[1], *payloads] if state.exists else payloads,
            )
        )
        unexpired = intervals.filter(pc.greater(intervals["leaves"], last_closed))
        if len(unexpired):
            starts = np.maximum(unexpired["enters"].to_numpy(), last_closed)
            unexpired = unexpired.set_column(
                _INTERVAL_KEYS.index("enters"),
                unexpired.field("enters"),
                pa.array(starts, pa.int32()),
            )
            state.update(
                (
                    None,
                    _serialize_intervals(
                        _aggregate_intervals(unexpired, _INTERVAL_KEYS)
                    ),
                )
            )
            self._wake_at_close(state, max(int(starts.min()), last_closed + 1))
        else:
            state.remove()
        started = intervals.filter(pc.less_equal(intervals["enters"], last_closed))
        return [_compute_running_totals(started, last_closed)] if len(started) else []

    def _wake_at_close(self, state: GroupState, day: int) -> None:
        # Subtract 1 ms because a timer fires only once the watermark is strictly past it.
        state.setTimeoutTimestamp((day + 1 + self.wait_days) * _DAY_MILLIS - 1)


def _compute_running_totals(stays: pa.Table, last_day: int) -> pd.DataFrame:
    """Return each account's running total on every day up to ``last_day`` on which an interval starts or ends."""
    accounts = stays["account_id"].combine_chunks().dictionary_encode()
    starts, ends, amounts = (
        stays[name].to_numpy() for name in ("enters", "leaves", "amount")
    )
    first_day = int(starts.min())
    expired = ends <= last_day
    # Encode each (account, day) pair as one integer key by giving every account its own contiguous range.
    num_days = last_day - first_day + 1
    offsets = accounts.indices.to_numpy().astype(np.int64) * num_days - first_day
    keys, key_indices = np.unique(
        np.concatenate([offsets + starts, (offsets + ends)[expired]]),
        return_inverse=True,
    )
    account_indices, days = np.divmod(keys, num_days)
    deltas = {
        "stays": np.bincount(
            key_indices, np.repeat([1, -1], [len(starts), expired.sum()])
        ),
        "amount": np.bincount(
            key_indices, np.concatenate([amounts, -amounts[expired]])
        ),
    }
    cumulative = pd.DataFrame(deltas).groupby(account_indices, sort=False).cumsum()
    totals = np.where(cumulative["stays"] > 0, cumulative["amount"] / MILLION, 0.0)
    splits = np.flatnonzero(np.diff(account_indices)) + 1
    columns = {
        "days": np.split((days + first_day).astype(np.int32), splits),
        "totals": np.split(totals, splits),
    }
    return pd.DataFrame({"account_id": accounts.dictionary.to_pylist(), **columns})


def _aggregate_intervals(stays: pa.Table, keys: list[str]) -> pa.Table:
    sums = stays.group_by(keys, use_threads=False).aggregate([("amount", "sum")])
    return (
        sums.select([*keys, "amount_sum"])
        .rename_columns([*keys, "amount"])
        .combine_chunks()
    )


def _serialize_intervals(stays: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, stays.schema, options=options) as writer:
        writer.write_table(stays)
    return sink.getvalue().to_pybytes()


def _deserialize_intervals(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
