"""Find duplicate rows in an export that has no transaction key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.frames import column, columns
from tillroll.operators.roles import RoleColumns, Roles


def find_duplicate_rows(
    df: DataFrame, id_col: str, roles: Roles = Roles()
) -> DataFrame:
    """Return one row per group of duplicates, comparing all columns except ``id_col``.

    Reports do not deduplicate, so ``surplus_revenue`` is the amount they overstate if the
    duplicates are errors. Rows are compared by value rather than by hash. Duplicates are combined
    map-side before the shuffle, so a heavily duplicated row does not cause skew.
    """
    revenue = RoleColumns(df, roles).revenue
    compare_cols = [name for name in df.columns if name != id_col]
    counts_df = df.groupBy(*columns(compare_cols)).agg(
        F.min(column(id_col)).alias("_first"),
        F.max(column(id_col)).alias("_last"),
        F.count("*").alias("_copies"),
    )
    row_count = F.col("_copies")
    return counts_df.where(row_count > 1).select(
        F.col("_first").alias(f"first_{id_col}"),
        F.col("_last").alias(f"last_{id_col}"),
        row_count.alias("copies"),
        F.coalesce((row_count - 1) * revenue, F.lit(0.0)).alias("surplus_revenue"),
    )
