"""Size estimates for choosing between a plan optimized for small data and one that scales to any size."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from revpulse.sources import files

# Target on-disk bytes per task. Compressed rows expand about 20x in a sort or aggregation.
TASK_BYTES = 6 * 2**20

# Spark reports an unknown size as a huge value, which yields a task count far above this limit.
_MAX_TASKS = 2**20


def is_small(df: DataFrame) -> bool:
    """Whether everything that a frame reads stays within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate multiplies the sides of every join. The size of the sources is a far closer bound
    for frames that have no more rows than they read.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return get_source_bytes(df) <= broadcast_threshold


def get_source_bytes(df: DataFrame) -> int:
    """Return the on-disk size of a DataFrame's source tables and checkpoints. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _get_stored_bytes(df.sparkSession, leaves.apply(index))
        for index in range(leaves.size())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to be tuned to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into one partition per ``TASK_BYTES`` of source data, and at least one per core.

    This keeps rows per task roughly constant for sorts, windows and aggregations on these keys at any input size.
    There is no map-side combine, so keys must not be skewed. Uses the session's shuffle partition count if the
    size is unknown.
    """
    spark = df.sparkSession
    num_tasks = get_source_bytes(df) // TASK_BYTES + 1
    num_partitions = (
        max(num_tasks, spark.sparkContext.defaultParallelism)
        if num_tasks <= _MAX_TASKS
        else get_shuffle_partitions(spark)
    )
    return df.repartition(num_partitions, *keys)


def _get_stored_bytes(spark: SparkSession, source: JavaObject) -> int:
    if source.nodeName() == "LogicalRDD":
        checkpoint = source.rdd().getCheckpointFile()
        if checkpoint.isDefined():
            return files.get_total_bytes(spark, checkpoint.get())
    return int(str(source.stats().sizeInBytes()))
