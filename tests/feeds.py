"""Streaming test helpers for adding input files one at a time and injecting failures."""

import os
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tests.datasets import Rows, write_file

USAGE_TABLE = "daily_usage_logs"

_timestamp_counter = count(int(time.time()) - 10_000)


def touch(path: Path) -> None:
    """Set a strictly increasing modification time, regardless of the file system's timestamp resolution."""
    os.utime(path, (timestamp := next(_timestamp_counter), timestamp))


def add_feed_file(source: str, name: str, rows: Rows) -> None:
    """Add one file to the feed of a table."""
    folder = Path(source, f"{name}.parquet")
    write_file(folder / "_arriving", name, rows)
    touch(folder / "_arriving")
    (folder / "_arriving").rename(
        folder / f"part-{len(list(folder.iterdir()))}.parquet"
    )


def crash_before_batch_commit():
    """Patch ``foreachBatch`` to fail after a micro-batch finishes its writes but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, on_batch):
        def process_then_crash(batch, batch_id):
            on_batch(batch, batch_id)
            raise RuntimeError("simulated crash")

        return original_foreach_batch(writer, process_then_crash)

    return patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@contextmanager
def running(
    spark: SparkSession, job: Callable[[], object]
) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Run a job in a background thread until the block exits, yielding a function that polls for a condition."""

    def wait_until(condition: Callable[[], object]) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert not future.done(), future.result()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        try:
            yield wait_until
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.1)
