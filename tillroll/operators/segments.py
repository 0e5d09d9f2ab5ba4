"""Compute revenue and revenue share for each value of a segment column, at any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.frames import (
    broadcast_if_small,
    columns,
    null_safe_join,
    enable_exchange_reuse,
)
from tillroll.functions.amounts import safe_divide, total, sum_over_window
from tillroll.operators.measures import aggregate_revenue_by
from tillroll.operators.ranking import (
    POSITION_COL,
    revenue_sort_order,
    fits_single_partition,
    with_row_number,
)
from tillroll.operators.roles import RoleColumns, Roles


def segment_analysis(
    df: DataFrame, segment: str, roles: Roles = Roles(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute revenue measures and share per ``segment`` value, sorted by revenue descending.

    Rows with a null segment are excluded from both the groups and the denominator, so the shares
    sum to 100. Raises ``ValueError`` if the column does not exist.
    """
    return _compute_segment_shares(df, segment, roles, by).orderBy(
        *columns(by), *revenue_sort_order(segment)
    )


def rank_segments(
    df: DataFrame, segment: str, roles: Roles = Roles(), by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``segment_analysis`` rows with their rank in a ``revenue_rank`` column.

    Triggers Spark jobs when called.
    """
    ranked_df = with_row_number(
        _compute_segment_shares(df, segment, roles, by), revenue_sort_order(segment), by
    )
    return ranked_df.withColumnRenamed(POSITION_COL, "revenue_rank")


def multi_segment(df: DataFrame, roles: Roles) -> DataFrame:
    """Compute ``segment_analysis`` independently for each of ``roles.segments`` in a single scan.

    ``dimension`` holds the column name and ``segment`` holds its value as a string. Missing columns
    are skipped.
    """
    role_cols = RoleColumns(df, roles)
    # With no segments, a null placeholder produces an empty result with the expected schema.
    dimensions = role_cols.segments or {"": F.lit(None)}
    dimension_structs = [
        F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("segment"))
        for name, value in dimensions.items()
    ]
    unpivoted_df = df.select(
        role_cols.revenue.alias("revenue"), F.inline(F.array(*dimension_structs))
    )
    totals_df = aggregate_revenue_by(
        unpivoted_df, F.col("revenue"), F.col("segment"), "segment", by=["dimension"]
    )
    shares_df = with_revenue_share(
        totals_df, ["dimension"], group_count=len(dimensions)
    )
    return shares_df.orderBy("dimension", *revenue_sort_order("segment"))


def with_revenue_share(
    totals_df: DataFrame,
    by: Sequence[str] = (),
    group_rows: int | None = None,
    group_count: int | None = None,
) -> DataFrame:
    """Convert ``revenue_measures`` to segment rows by adding each row's share of its group total.

    Uses a window if ``group_rows``, the size of the largest group, is known and small enough.
    Otherwise the group totals are aggregated separately and joined back, using a broadcast join if
    ``group_count`` is small enough.
    """
    revenue = F.col("total_revenue")
    totals_df = totals_df.withColumnRenamed("avg_revenue", "avg_order_value")
    if fits_single_partition(group_rows):
        group_total = sum_over_window(revenue, Window.partitionBy(*columns(by)))
    else:
        totals_df = enable_exchange_reuse(totals_df)
        group_totals_df = totals_df.groupBy(*columns(by)).agg(
            total(revenue).alias("_whole")
        )
        if by:
            totals_df = null_safe_join(
                totals_df, broadcast_if_small(group_totals_df, group_count), by
            )
        group_total = F.col("_whole") if by else group_totals_df.scalar()
    return totals_df.withColumn(
        "revenue_share_pct", safe_divide(revenue, group_total) * 100
    ).drop("_whole")


def _compute_segment_shares(
    df: DataFrame, segment: str, roles: Roles, by: Sequence[str]
) -> DataFrame:
    role_cols = RoleColumns(df, roles)
    return with_revenue_share(
        aggregate_revenue_by(
            df, role_cols.revenue, role_cols.segment(segment), segment, by
        ),
        by,
    )
