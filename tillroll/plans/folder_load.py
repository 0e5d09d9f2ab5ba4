"""Load a drop folder of mixed files into one wide table, keeping every column of every file."""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.frames import broadcast_if_small, alias_with_split_codegen
from tillroll.functions.amounts import round_to_cents, total
from tillroll.functions.headers import has_date_keyword
from tillroll.operators.roles import RoleColumns, Roles
from tillroll.sinks.runs import new_run
from tillroll.sinks.tables import write_sparse_table, write_table
from tillroll.sources.audits import upload_status_columns
from tillroll.sources.fields import (
    ColumnType,
    field_index,
    parse_fields_as,
    select_typed_fields,
)
from tillroll.sources.layout import (
    FILE_KEY,
    SHEET_COLUMNS,
    RowKind,
    Status,
    column_names,
    has_status,
    is_kind,
    file_extension,
)
from tillroll.sources.uploads import Uploads
from tillroll.storage import stage_as_parquet

# Columns in less than this fraction of files are rare and are written in groups of this size.
COMMON_COLUMN_THRESHOLD = 0.01
COLUMNS_PER_GROUP = 64

_SHEET_KEY = (*FILE_KEY, "sheet_position")
_SPARK_TYPES = {
    ColumnType.DOUBLE: DoubleType(),
    ColumnType.TIMESTAMP: TimestampNTZType(),
    ColumnType.STRING: StringType(),
}


@dataclass(frozen=True)
class FolderLoadResult:
    """The tables written by ``load_folder``.

    Attributes:
        records: The union of all files' columns. ``_file_source``, ``_file_id``, ``_file_path``,
            ``_sheet_position`` and ``_record_no`` hold row lineage; no header begins with ``_``.
        log: One row per upload, or per sheet if all are read, with its ``Status``, its columns and
            its row count in ``records``.
    """

    records: DataFrame
    log: DataFrame


def load_folder(
    uploads: Uploads,
    output_dir: str,
    *,
    numbers: Collection[str] = ("quantity", "revenue"),
    not_dates: Collection[str] = (),
) -> FolderLoadResult:
    """Load every readable upload, with or without revenue, as a new run under ``output_dir``.

    Types are inferred from column names, so one anomalous file cannot change the table's schema:
    ``numbers`` are doubles, names with a date keyword that are not in ``not_dates`` are timestamps,
    and the rest are strings. All columns are kept, ordered by descending frequency.

    The column count grows with the number of files, and nearly all added columns are rare. Files
    with rare columns are therefore converted and stored separately, so no record incurs the cost
    of the full schema width.
    """
    # Parse the files once. Column discovery and the log then scan only the file metadata partition.
    parsed_df = stage_as_parquet(
        uploads.records().drop("header", "record"), partition_by="kind"
    )
    files_df = parsed_df.where(is_kind(RowKind.FILE))

    def infer_type(name: str) -> ColumnType:
        if name in numbers:
            return ColumnType.DOUBLE
        is_date = has_date_keyword(name) and name not in not_dates
        return ColumnType.TIMESTAMP if is_date else ColumnType.STRING

    data_df = parsed_df.where(is_kind(RowKind.DATA))
    file_counts = _count_files_per_column(files_df)
    column_types = {name: infer_type(name) for name in file_counts}
    lineage_cols = [
        F.col(name).alias(f"_{name}")
        for name in (*_SHEET_KEY, "file_path", "record_no")
    ]
    data_fields = [
        StructField(name, _SPARK_TYPES[column_types[name]]) for name in column_types
    ]
    schema = StructType([*data_df.select(lineage_cols).schema, *data_fields])
    min_files = (
        COMMON_COLUMN_THRESHOLD * files_df.count()
        if len(file_counts) > COLUMNS_PER_GROUP
        else 0
    )
    group_dfs = _split_into_typed_groups(
        data_df,
        files_df,
        column_types,
        sum(n >= min_files for n in file_counts.values()),
        lineage_cols,
    )
    with new_run(uploads.spark, output_dir) as run_dir:
        records = write_sparse_table(
            uploads.spark, group_dfs, schema, run_dir, "records"
        )
        return FolderLoadResult(
            records,
            write_table(
                _build_load_log(uploads, files_df, records), run_dir, "load_log"
            ),
        )


def summarize_loaded_files(load: FolderLoadResult, roles: Roles = Roles()) -> DataFrame:
    """Return the log of each readable file or sheet with its order count, revenue and date range."""
    records = load.records
    if roles.revenue not in records.columns:
        records = records.withColumn(roles.revenue, F.lit(None).cast("double"))
    role_cols = RoleColumns(records, roles)
    measures = [
        F.count(role_cols.revenue).alias("num_orders"),
        round_to_cents(total(role_cols.revenue)).alias("total_revenue"),
        F.min(role_cols.moment).alias("first_date"),
        F.max(role_cols.moment).alias("last_date"),
    ]
    readable_df = load.log.where(has_status(Status.LOADED, Status.EMPTY))
    summary_df = _join_file_measures(readable_df, records, *measures)
    return summary_df.fillna(0, ["row_count", "num_orders", "total_revenue"])


def _count_files_per_column(files_df: DataFrame) -> dict[str, int]:
    """Count the files or sheets that contain each column name, most common first."""
    counts = (
        files_df.select(F.explode(column_names()).alias("name")).groupBy("name").count()
    )
    return dict(sorted(counts.collect(), key=lambda row: (-row[1], row[0])))


def _split_into_typed_groups(
    data_df: DataFrame,
    files_df: DataFrame,
    column_types: Mapping[str, ColumnType],
    n_common: int,
    lineage_cols: Sequence[Column],
) -> Iterator[DataFrame]:
    """Split records into groups, each with only the columns present in its files.

    Files with only the first ``n_common`` columns form one group; the others are grouped by their
    rarest column.
    """
    names = list(column_types)
    if n_common == len(names):
        yield select_typed_fields(data_df, column_types, lineage_cols)
        return

    rare_headers = stage_as_parquet(_group_rare_headers(files_df, names, n_common))
    (n_fields,) = rare_headers.agg(F.sum(F.size("ranks"))).first()
    group_lookup = broadcast_if_small(rare_headers.drop("ranks"), n_fields)
    common_types = {name: column_types[name] for name in names[:n_common]}
    yield select_typed_fields(
        data_df.join(group_lookup, "columns", "left_anti"), common_types, lineage_cols
    )

    # Parse by position so all columns share one set of parsers. Each group then only selects values.
    parsed_cols = [
        parse_fields_as(column_type).alias(f"as_{column_type}")
        for column_type in _SPARK_TYPES
    ]
    rare_df = data_df.join(group_lookup, "columns").select(
        *lineage_cols, "columns", *parsed_cols, "group"
    )
    lineage_names = rare_df.columns[: len(lineage_cols)]
    rare_df = stage_as_parquet(rare_df, partition_by="group")
    names_by_group = defaultdict(list)
    for group, rank in sorted(
        rare_headers.select("group", F.explode("ranks")).distinct().collect()
    ):
        names_by_group[group].append(names[rank])
    for group, group_names in names_by_group.items():
        value_cols = {
            name: F.get(f"as_{column_types[name]}", field_index(name))
            for name in group_names
        }
        yield rare_df.where(F.col("group") == group).select(
            *lineage_names, *alias_with_split_codegen(value_cols)
        )


def _group_rare_headers(
    files_df: DataFrame, names: Sequence[str], n_common: int
) -> DataFrame:
    """Return each distinct header that has a rare column, with its ``ranks`` in ``names`` and ``group``."""
    ranks_df = files_df.sparkSession.createDataFrame(
        pa.table({"name": names, "rank": range(len(names))})
    )
    return (
        files_df.select("columns")
        .distinct()
        .withColumn("name", F.explode(column_names()))
        .join(broadcast_if_small(ranks_df, len(names)), "name")
        .groupBy("columns")
        .agg(F.collect_list("rank").alias("ranks"))
        .withColumn(
            "group", F.floor((F.array_max("ranks") - n_common) / COLUMNS_PER_GROUP)
        )
        .where(F.col("group") >= 0)
    )


def _join_file_measures(
    files_df: DataFrame, records: DataFrame, *measures: Column
) -> DataFrame:
    """Join aggregates of the stored rows to each file or sheet; null if it has no rows."""
    group_keys = [f"_{name}" for name in _SHEET_KEY]
    join_condition = F.expr(" AND ".join(f"{name} <=> _{name}" for name in _SHEET_KEY))
    aggregated_df = records.groupBy(group_keys).agg(*measures)
    return files_df.join(aggregated_df, join_condition, "left").drop(*group_keys)


def _build_load_log(
    uploads: Uploads, files_df: DataFrame, records: DataFrame
) -> DataFrame:
    """Build the load log, taking row counts from the stored table so the two always agree."""
    row_count = F.when(has_status(Status.LOADED), F.coalesce("stored", F.lit(0)))
    return _join_file_measures(files_df, records, F.count("*").alias("stored")).select(
        *FILE_KEY,
        "file_path",
        file_extension("file_path").alias("suffix"),
        *SHEET_COLUMNS,
        *upload_status_columns(uploads),
        "columns",
        row_count.alias("row_count"),
        "column_count",
    )
