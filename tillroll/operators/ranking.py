"""Sort and assign row numbers to aggregates of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.frames import column, columns, null_safe_join
from tillroll.functions.amounts import round_to_cents
from tillroll.storage import checkpoint

POSITION_COL = "_position"

# Maximum rows per group that a window may sort in a single task.
WINDOW_ROWS = 100_000


def fits_single_partition(group_rows: int | None) -> bool:
    """Return whether every group is known to be small enough for a window function."""
    return group_rows is not None and group_rows <= WINDOW_ROWS


def revenue_sort_order(key: str) -> list[Column]:
    """Return the ranking order: revenue rounded to cents descending, then ``key`` by code point."""
    return [round_to_cents("total_revenue").desc(), column(key).cast("string").asc()]


def top_n_per_group(
    df: DataFrame, order_by: list[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row numbers.

    Spark applies the limit within each partition first, so few rows are shuffled.
    """
    if n < 0:
        raise ValueError(f"The number of top rows cannot be negative: {n}")
    candidates_df = df if by else df.orderBy(*order_by).limit(n)
    position = F.row_number().over(Window.partitionBy(*columns(by)).orderBy(*order_by))
    return candidates_df.withColumn(POSITION_COL, position).where(
        F.col(POSITION_COL) <= n
    )


def with_row_number(
    df: DataFrame,
    order_by: list[Column],
    by: Sequence[str] = (),
    group_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``, which must have no ties.

    Uses a window if ``group_rows``, the size of the largest group, is known and small enough.
    Otherwise the rows are range-partitioned, numbered in parallel and then offset by the row count
    of the preceding partitions.
    """
    keys = columns(by)
    if fits_single_partition(group_rows):
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(POSITION_COL, position.cast("long"))

    # Range boundaries are sampled. Checkpoint so that the counts and the row numbers use the same
    # partitions even if a lost task is retried.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = partitioned_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial")
    )
    last_position = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = partition_stats_df.select(
        *keys, "_range", (last_position - F.col("_last_serial")).alias("_shift")
    )
    # Without grouping keys there is at most one offset per shuffle partition, so broadcast is safe.
    joined_df = null_safe_join(
        partitioned_df, offsets_df if by else F.broadcast(offsets_df), [*by, "_range"]
    )
    return joined_df.select(
        *columns(df.columns), F.expr("_serial + _shift").alias(POSITION_COL)
    )
