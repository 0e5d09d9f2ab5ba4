"""Append-only tables that store each numbered batch in an immutable partition.

A batch is committed once its marker file exists, and the marker is written last. If a job fails
before committing, readers ignore its partition and the next job uses a new batch ID. Concurrent
writers are not supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.storage import join_path, create_marker, list_folder_numbers

BATCH_COL = "_batch"

_PARTITION_PREFIX = f"{BATCH_COL}="
_COMMIT_MARKER = "_COMMITTED"


def batch_partition_name(batch_id: int) -> str:
    """Return the partition directory name for a batch."""
    return f"{_PARTITION_PREFIX}{batch_id}"


def next_batch_id(spark: SparkSession, *paths: str) -> int:
    """Return an ID above every batch ID, committed or not, in the tables at ``paths``."""
    return 1 + max(
        (
            n
            for path in paths
            for n in list_folder_numbers(spark, path, _PARTITION_PREFIX)
        ),
        default=0,
    )


def commit_batch(spark: SparkSession, path: str, batch_id: int) -> None:
    """Write the commit marker for a batch of the table at ``path``."""
    create_marker(
        spark, join_path(path, batch_partition_name(batch_id), _COMMIT_MARKER)
    )


def get_committed_batches(spark: SparkSession, path: str) -> set[int]:
    """Return the IDs of all committed batches."""
    return list_folder_numbers(spark, path, _PARTITION_PREFIX, _COMMIT_MARKER)


def read_batches(
    spark: SparkSession, path: str, schema: StructType, batch_ids: set[int]
) -> DataFrame:
    """Read the batches in ``batch_ids``, with each row's batch ID in ``BATCH_COL``."""
    reader = spark.read.schema(StructType([*schema]).add(BATCH_COL, "integer"))
    if not batch_ids:
        return reader.parquet()
    excluded_ids = sorted(set(range(1, max(batch_ids))) - batch_ids)
    return reader.parquet(path).where(
        (F.col(BATCH_COL) <= max(batch_ids)) & ~F.col(BATCH_COL).isin(excluded_ids)
    )
