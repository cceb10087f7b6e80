"""Checkpointing and staging of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from revpulse.errors import ConfigurationError
from revpulse.session import changed_settings
from revpulse.sources import files
from revpulse.sources.formats import read_files
from revpulse.sources.sizes import is_small

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups allow a file to be split across multiple tasks.
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 2 * 2**20,
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="revpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique path for the job under the checkpoint folder."""
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_checkpoint_folder(spark).rstrip('/')}/revpulse/{job_name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, truncating its lineage and preserving row order.

    With ``release_shuffles``, Spark deletes the shuffle files immediately instead of waiting for garbage
    collection. Use it when a large shuffle produces a small result.
    """
    get_checkpoint_folder(frame.sparkSession)
    if not release_shuffles:
        return frame.checkpoint()
    with changed_settings(frame.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        cleanup_enabled_df = frame.select(
            "*"
        )  # A DataFrame captures this setting when it is created.
    return cleanup_enabled_df.checkpoint()


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as Parquet for the duration of the block.

    For large datasets this uses far less storage than :func:`materialize` and allows column pruning on later reads.
    The files are written to a dedicated temporary folder, which is deleted on exit.
    """
    spark = frame.sparkSession
    with files.temporary_folder(spark, get_checkpoint_folder(spark)) as folder:
        frame.write.options(**_STAGING_WRITE_OPTIONS).parquet(f"{folder}/rows")
        yield read_files(spark, f"{folder}/rows", frame.schema)


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse, unless its sources are small enough to make recomputation cheap."""
    return frame if is_small(frame) else materialize(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Partitions lost to executor failure are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
