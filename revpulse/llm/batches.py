"""Helpers for running NumPy code on size-limited Arrow batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf

from revpulse.llm.expressions import sanitize_text

# Process text in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_VALUES_PER_CHUNK = 4096


def prepare_workers(spark: SparkSession) -> None:
    """Add this package's location to the workers' ``PYTHONPATH`` and set the Arrow batch size limit if unset."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield row slices of ``texts`` within both limits. An oversized text gets its own slice and is never split."""
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_values(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF. It must return an array of the same length as its input."""
    prepare_workers(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream Python UDF or filter.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def with_text_slicing(
    func: Callable[[pa.Array], pa.Array], **limits: int
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``func`` to run on each slice from :func:`iter_text_slices` and concatenate the results."""
    return lambda texts: pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in iter_text_slices(texts, **limits)]
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    **limits: int
) -> Column:
    """Like :func:`map_values`, but pass ``func`` slices of non-null texts (see :func:`iter_text_slices`)."""
    return map_values(
        sanitize_text(text), with_text_slicing(func, **limits), return_type
    )


def map_text_blocks(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int,
) -> Column:
    """Like :func:`map_texts`, but combine a partition's batches into blocks of about ``size`` bytes per call."""

    def process_block(block: list[pa.Array]) -> Iterator[pa.Array]:
        results = func(pa.concat_arrays(block))
        for batch in block:
            yield results[: len(batch)]
            results = results[len(batch) :]

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block, buffered_bytes = [], 0
        for batch in batches:
            block.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= size:
                yield from process_block(block)
                block, buffered_bytes = [], 0
        if block:
            yield from process_block(block)

    return _map_partition(sanitize_text(text), apply, return_type)


def map_chained(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Like :func:`map_values`, but for chaining after :func:`map_chained` or :func:`map_text_blocks`.

    The intermediate result stays in the Python worker.
    """
    return _map_partition(values, lambda batches: map(func, batches), return_type)


def _map_partition(
    values: Column, func: Callable[[Iterator], Iterator], return_type: str
) -> Column:
    prepare_workers(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    return arrow_udf(apply, return_type).asNondeterministic()(values)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Configure the Python workers and apply ``func`` with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_size`` rows without splitting a group across batches.

    Unlike ``applyInArrow``, this avoids one Python call per group. ``key`` must be a non-null integer column, ``df``
    must already be partitioned by it, and the caller must limit the group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for chunk in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            combined = pa.concat_batches([*pending, chunk])
            keys = combined[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield func(combined.slice(0, last_group_start))
            pending = [combined.slice(last_group_start)]
        yield from map(func, pending)

    return map_batches(df.sortWithinPartitions(key), apply, schema)


def iter_query_blocks(
    queries_df: DataFrame, size_func: Callable[[Row], float], max_size: float
) -> Iterator[list[Row]]:
    """Yield blocks of queries up to ``max_size``, fetching one partition at a time to the driver.

    An oversized query gets its own block.
    """
    block, block_size = [], 0
    for query in queries_df.toLocalIterator():
        if block and block_size + size_func(query) > max_size:
            yield block
            block, block_size = [], 0
        block.append(query)
        block_size += size_func(query)
    if block:
        yield block


def sum_arrays(
    df: DataFrame,
    compute_terms: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    sent_as: type = np.float64,
) -> np.ndarray:
    """Sum the arrays that ``compute_terms`` yields for each batch of ``df``. Return zeros if ``df`` is empty.

    Each task emits one partial sum, split into chunks that are shuffled and merged on the executors. The driver
    receives a single array of ``shape``, regardless of the number of tasks.
    """

    def serialize_chunks(chunks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if chunks:
            values = [chunk.astype(sent_as).tobytes() for chunk in chunks.values()]
            yield pa.record_batch({"start": list(chunks), "values": values})

    def deserialize_chunks(
        rows: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (row["start"], np.frombuffer(row["values"], sent_as).astype(float))
            for row in rows.to_pylist()
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape).ravel()
        for batch in batches:
            for term in compute_terms(batch):
                acc += term.ravel()
        chunks = {
            start: acc[start : start + _VALUES_PER_CHUNK]
            for start in range(0, len(acc), _VALUES_PER_CHUNK)
        }
        return serialize_chunks(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in deserialize_chunks(batch):
                sums[start] = sums.get(start, 0) + chunk
        return serialize_chunks(sums)

    schema = "start long, values binary"
    sums_df = map_batches(
        map_batches(df, sum_partition, schema).repartition("start"),
        merge_partial_sums,
        schema,
    )
    total = np.zeros(shape)
    for start, chunk in deserialize_chunks(sums_df.toArrow()):
        total.ravel()[start : start + len(chunk)] = chunk
    return total
