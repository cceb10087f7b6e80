"""File readers and writers, with format options chosen for lossless round trips."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    # Multiline CSV files are not splittable (one task reads each file), so cap their size.
    "csv": {**_CSV, "maxRecordsPerFile": 2_000_000},
    "json": {"ignoreNullFields": False},
}
_READ_OPTIONS = {
    "csv": {**_CSV, "multiLine": True, "enforceSchema": False, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


def write_files(
    frame: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> None:
    """Write a DataFrame to a folder that must not already exist. JSON is written as JSON Lines."""
    frame.write.format(file_format).options(
        **_WRITE_OPTIONS.get(file_format, {}) | options
    ).save(path)


def run_writes_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], object]]
) -> None:
    """Run independent writes concurrently so that small writes do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()


def read_files(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read files with an explicit schema. Defaults match :func:`write_files`; pass None to unset an option."""
    merged_options = {**_READ_OPTIONS.get(file_format, {}), **options}
    read_options = {
        name: value for name, value in merged_options.items() if value is not None
    }
    return (
        spark.read.format(file_format).schema(schema).options(**read_options).load(path)
    )
