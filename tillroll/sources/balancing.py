"""Rebalance parsing across tasks to handle skew: one file may hold a third of all records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.frames import union_all

# With this many tasks per core, scheduling absorbs the skew without a shuffle.
_SATURATION_TASKS_PER_CORE = 4
# Prevents a small input on a large cluster from producing thousands of tiny output files.
_MAX_FAN_OUT = 16

Transform = Callable[[DataFrame], DataFrame]


def count_scan_tasks(scan: DataFrame) -> int:
    """Return the number of tasks that will read a source, or 0 for a stream, where it is unknown."""
    return 0 if scan.isStreaming else scan.rdd.getNumPartitions()


def rebalance_chunks(
    uploads: DataFrame,
    scan_tasks: int,
    split: Transform,
    keep_whole: Transform,
    straggler_bytes: int,
) -> DataFrame:
    """Convert uploads into chunks, each with a ``chunk_no``, distributed evenly across tasks.

    An input that is small relative to the cluster is chunked with ``split`` and fully shuffled,
    which is cheap compared with skewed parsing. For larger inputs and streams, files go through
    ``keep_whole`` without a shuffle; a second scan selects those larger than ``straggler_bytes``,
    and only their chunks are shuffled.
    """
    num_partitions = _target_partition_count(uploads.sparkSession, scan_tasks)
    keys = ("file_id", "chunk_no")
    if not _should_skip_shuffle(uploads, scan_tasks):
        return split(uploads).repartition(num_partitions, *keys)
    large_files = uploads.where(f"file_size > {straggler_bytes}")
    small_files = uploads.where(f"file_size <= {straggler_bytes} OR file_size IS NULL")
    return union_all(
        [keep_whole(small_files), split(large_files).repartition(num_partitions, *keys)]
    )


def rebalance_files(uploads: DataFrame, scan_tasks: int) -> DataFrame:
    """Rebalance uploads like ``rebalance_chunks``, for work that needs each file unsplit."""
    if _should_skip_shuffle(uploads, scan_tasks):
        return uploads
    return uploads.repartition(
        _target_partition_count(uploads.sparkSession, scan_tasks), "file_id"
    )


def _should_skip_shuffle(uploads: DataFrame, scan_tasks: int) -> bool:
    cores = uploads.sparkSession.sparkContext.defaultParallelism
    return uploads.isStreaming or scan_tasks >= cores * _SATURATION_TASKS_PER_CORE


def _target_partition_count(spark: SparkSession, scan_tasks: int) -> int:
    """Return an explicit partition count, since AQE would coalesce by compressed size."""
    cores = spark.sparkContext.defaultParallelism
    if scan_tasks > cores:
        return min(scan_tasks, cores * _SATURATION_TASKS_PER_CORE)
    return min(cores, scan_tasks * _MAX_FAN_OUT) or cores
