"""Aggregate transactions by several keys in one scan, and materialize the result for reuse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.frames import columns
from tillroll.operators.measures import (
    ROLLUP_MEASURES,
    coverage_measures,
    revenue_measures,
)
from tillroll.operators.median import (
    BUCKET_COLUMN,
    bucket_measures,
    histogram_bucket,
    median_from_histogram,
)
from tillroll.operators.roles import RoleColumns
from tillroll.storage import stage_as_parquet

_GRAIN, _OVERALL = "_grain", "overall"


class Breakdowns:
    """Transaction measures aggregated overall, per revenue bucket, and per value of each key.

    The constructor runs one grouping-sets aggregation and stages the result partitioned by grouping
    set, so each query reads only the partitions and columns it needs. Rows are partially aggregated
    before the shuffle, so a skewed key costs no more than any other.
    """

    def __init__(
        self,
        df: DataFrame,
        role_columns: RoleColumns,
        keys: Mapping[str, Column],
        by: Sequence[str] = (),
    ):
        self._by = by
        self._key_names = {name: f"_key_{index}" for index, name in enumerate(keys)}
        revenue = F.col("_revenue")
        group_cols = columns(by)
        self._rows = df.select(
            *group_cols,
            role_columns.revenue.alias("_revenue"),
            role_columns.quantity.alias("_quantity"),
            role_columns.day.alias("_day"),
            *(key.alias(self._key_names[name]) for name, key in keys.items()),
        )
        grains = [BUCKET_COLUMN, *self._key_names.values()]
        grouping_sets = [group_cols, *([*group_cols, grain] for grain in grains)]
        grain_labels = (F.when(F.grouping(grain) == 0, grain) for grain in grains)
        totals = (
            self._rows.withColumn(
                BUCKET_COLUMN, histogram_bucket(revenue.cast("double"))
            )
            .groupingSets(grouping_sets, *group_cols, *grains)
            .agg(
                *revenue_measures(revenue),
                *coverage_measures(F.col("_quantity"), F.col("_day")),
                *bucket_measures(revenue.cast("double")),
                F.coalesce(*grain_labels, F.lit(_OVERALL)).alias(_GRAIN),
            )
        )
        self._totals = stage_as_parquet(totals, partition_by=_GRAIN)

    def overall(self) -> DataFrame:
        """Return one row of measures per ``by`` group, or no rows if the input is empty."""
        return self._of_grain(_OVERALL)

    def per(self, key: str, column_name: str) -> DataFrame:
        """Return the revenue measures for each non-null value of a key."""
        key_col = F.col(self._key_names[key])
        key_totals = self._of_grain(self._key_names[key]).where(key_col.isNotNull())
        return key_totals.select(
            *columns(self._by),
            key_col.alias(column_name),
            *ROLLUP_MEASURES,
            "revenue_std",
        )

    def medians(self) -> DataFrame:
        """Return the exact median revenue per ``by`` group. Triggers Spark jobs."""
        revenue = F.col("_revenue").cast("double")
        return median_from_histogram(
            self._of_grain(BUCKET_COLUMN), self._rows, revenue, self._by
        )

    def most_values(self) -> dict[str, int]:
        """Return each key's maximum cardinality across ``by`` groups. Triggers a Spark job."""
        key_names = self._key_names.values()
        grouped = self._of_grain(*key_names).groupBy(*columns(self._by))
        counts = grouped.agg(*(F.count(name).alias(name) for name in key_names))
        max_counts = counts.agg(*(F.max(name) for name in key_names)).first()
        return {key: count or 0 for key, count in zip(self._key_names, max_counts)}

    def _of_grain(self, *grains: str) -> DataFrame:
        return self._totals.where(F.col(_GRAIN).isin(*grains))
