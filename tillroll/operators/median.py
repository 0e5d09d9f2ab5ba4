"""Compute an exact distributed median without collecting the values in a single task.

Spark's built-in ``median`` merges every distinct value of a group into one task. This module builds
a histogram instead, which supports map-side aggregation and has a bounded size. Cumulative counts
identify the buckets containing the two middle ranks. A rank is resolved if it is the first or last
in its bucket, or if the bucket has one distinct value; otherwise another pass subdivides it.

Buckets are 0.01% wide. Amounts up to a billion use at most about 200,000 buckets, regardless of
row count. A median in cents takes one pass below $99, and two below about $400,000.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.frames import columns, is_broadcastable, null_safe_join
from tillroll.functions.amounts import mean
from tillroll.operators.roles import RoleColumns, Roles
from tillroll.storage import checkpoint

BUCKET_COLUMN = "_bucket"

_BUCKETS_PER_LOG_UNIT = 10_000
_SLICES_PER_BUCKET = 4096


def histogram_bucket(value: Column) -> Column:
    """Map a value to its log-scale histogram bucket. The mapping is non-decreasing."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def bucket_measures(value: Column) -> list[Column]:
    """Return the count, min and max aggregates for a histogram bucket."""
    return [
        F.count(value).alias("_count"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    ]


def median_order_value(
    df: DataFrame, roles: Roles = Roles(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact median revenue. Triggers Spark jobs when called.

    For an even count, this is the mean of the two middle values. The result is null for a table or
    ``by`` group with no revenue.
    """
    revenue = RoleColumns(df, roles).revenue.cast("double")
    histogram_df = df.groupBy(
        *columns(by), histogram_bucket(revenue).alias(BUCKET_COLUMN)
    ).agg(*bucket_measures(revenue))
    return median_from_histogram(histogram_df, df, revenue, by)


def median_from_histogram(
    histogram_df: DataFrame, df: DataFrame, value: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the median from a histogram built as part of another aggregation.

    ``histogram_df`` must contain the ``by`` columns, ``BUCKET_COLUMN`` and the ``bucket_measures``
    of ``value``. ``df`` is rescanned only if the histogram does not resolve every group.
    """
    keys = columns(by)
    values_df = df.select(
        *keys, value.alias("_value"), histogram_bucket(value).alias(BUCKET_COLUMN)
    )
    resolved_value = F.expr(
        "CASE WHEN _rank = 1 OR _low = _high THEN _low WHEN _rank = _count THEN _high END"
    )
    is_unresolved = resolved_value.isNull() & (F.col("_count") > 0)
    ranges_df = checkpoint(_find_median_buckets(histogram_df, keys))
    while unresolved_count := (unresolved_df := ranges_df.where(is_unresolved)).count():
        if is_broadcastable(unresolved_count):
            refined_df = _refine_ranges(
                values_df.withColumn("_rows", F.lit(1)), F.broadcast(unresolved_df), by
            )
        else:
            # Pre-aggregate equal values before the shuffle so a frequent price does not cause skew.
            value_counts_df = values_df.groupBy(*columns(values_df.columns)).agg(
                F.count("*").alias("_rows")
            )
            refined_df = _refine_ranges(value_counts_df, unresolved_df, by)
        ranges_df = checkpoint(ranges_df.where(~is_unresolved).unionByName(refined_df))
    return ranges_df.groupBy(*keys).agg(
        mean(resolved_value).alias("median_order_value")
    )


def _find_median_buckets(histogram_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return two rows per group: the buckets containing its lower and upper middle values."""
    bucket_window = Window.partitionBy(*keys).orderBy(BUCKET_COLUMN)
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram_df.withColumns(
        {
            "_through": F.sum("_count").over(bucket_window),
            "_size": F.sum("_count").over(group_window),
        }
    )
    ranks = F.expr("array((_size + 1) DIV 2, _size DIV 2 + 1)")
    return _filter_ranges_by_rank(
        cumulative_df.select("*", F.posexplode(ranks).alias("_side", "_rank")), keys
    )


def _refine_ranges(
    values_df: DataFrame, unresolved_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Split each unresolved range into equal-width slices and keep the one with the target rank."""
    keys = columns(by)
    slice_index = F.expr(
        f"floor((_value - _low) / (_high - _low) * {_SLICES_PER_BUCKET})"
    )
    slices_df = (
        null_safe_join(values_df, unresolved_df, [*by, BUCKET_COLUMN])
        .where("_value BETWEEN _low AND _high")
        .groupBy(*keys, BUCKET_COLUMN, "_side", "_rank", slice_index.alias("_slice"))
        .agg(F.sum("_rows").alias("_count"), *bucket_measures(F.col("_value"))[1:])
    )
    slice_window = Window.partitionBy(*keys, "_side").orderBy("_slice")
    return _filter_ranges_by_rank(
        slices_df.withColumn("_through", F.sum("_count").over(slice_window)), keys
    )


def _filter_ranges_by_rank(ranges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the ranges containing the target rank, and make the rank relative to the range start.

    The null bucket may also be retained, so that a group with no revenue still has a row.
    """
    relative_rank = F.expr("_rank - (_through - _count)").alias("_rank")
    return ranges_df.select(
        *keys, BUCKET_COLUMN, "_side", "_count", "_low", "_high", relative_rank
    ).where("_rank BETWEEN 1 AND greatest(_count, 1)")
