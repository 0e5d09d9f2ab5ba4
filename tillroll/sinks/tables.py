"""Write Parquet tables."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.frames import columns, run_concurrently
from tillroll.functions.headers import normalize_names
from tillroll.storage import (
    join_path,
    copy_single_part_file,
    create_scratch_folder,
    new_output_path,
)

# Readers infer a table's schema from its first file, and this name sorts before Spark's "part-".
_SCHEMA_FILE = "all-columns.parquet"


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as a new table ``name`` in ``folder`` and read it back as a DataFrame."""
    path = new_output_path(df.sparkSession, folder, name)
    df.write.parquet(path, partitionBy=partition_by)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*columns(df.columns))
    )


def write_sparse_table(
    spark: SparkSession,
    dfs: Iterable[DataFrame],
    schema: StructType,
    folder: str,
    name: str,
) -> DataFrame:
    """Like ``write_table``, for ``dfs`` that each have a subset of the columns in ``schema``.

    Each DataFrame's files contain only its own columns, and missing columns are read as null. An
    additional zero-row file stores the full schema.
    """
    path = new_output_path(spark, folder, name)
    for df in dfs:
        df.write.parquet(path, mode="append")
    reader = spark.read.schema(schema)
    schema_dir = create_scratch_folder(spark, "schema")
    reader.parquet(path).limit(0).write.parquet(schema_dir, mode="append")
    copy_single_part_file(spark, schema_dir, join_path(path, _SCHEMA_FILE))
    return reader.parquet(path)


def export_charts(charts: Mapping[str, DataFrame], folder: str) -> list[str]:
    """Write the tables from ``build_chart_tables`` concurrently and return their paths in order."""
    if not charts:
        return []
    # Chart names can come from arbitrary column names, so normalize them to prevent path traversal.
    names = normalize_names(charts)
    tables = list(charts.values())
    write_tasks = [
        partial(write_table, table, folder, name) for name, table in zip(names, tables)
    ]
    run_concurrently(tables[0].sparkSession, write_tasks)
    return [join_path(folder, name) for name in names]
