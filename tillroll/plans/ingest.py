"""Load uploads into one typed transaction table, with a quarantine table and an upload log.

Parsing is the expensive step, so it runs once: every row is tagged with its target table, and a
single write, partitioned by that tag, populates all three tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType, TimestampNTZType

from tillroll.frames import columns
from tillroll.operators.roles import Roles
from tillroll.sinks.batches import (
    commit_batch,
    get_committed_batches,
    next_batch_id,
    batch_partition_name,
    read_batches,
)
from tillroll.sinks.runs import new_run
from tillroll.sinks.tables import write_table
from tillroll.sources.audits import upload_status_columns
from tillroll.sources.fields import ColumnType, select_typed_fields
from tillroll.sources.layout import (
    FILE_KEY,
    RowKind,
    Status,
    has_column,
    has_status,
    is_kind,
    is_quarantined,
)
from tillroll.sources.uploads import Uploads
from tillroll.storage import join_path, glob_paths

# The columns that outlets usually send.
DEFAULT_INGEST_ROLES = Roles(segments=("region", "channel"))

LOAD_FOLDER = "load"
TABLE_COL = "_table"

_TRANSACTIONS = "transactions"
_QUARANTINE = "quarantine"
_UPLOADS = "uploads"
_RECORD_KEY = (*FILE_KEY, "record_no")
_KEY_SCHEMA = "file_source string, file_id bigint, record_no bigint"
_DETAIL_SCHEMA = f"""
    _quarantined struct<file_path string, problem string, record string>,
    _upload struct<
        file_path string, uploaded_at timestamp_ntz, status string, reason string, columns string>,
    {TABLE_COL} string"""
_SPARK_TYPES = {
    ColumnType.TIMESTAMP: TimestampNTZType(),
    ColumnType.STRING: StringType(),
    ColumnType.DOUBLE: DoubleType(),
}


@dataclass(frozen=True)
class Load:
    """Reader for the tables written by ``ingest``, ``ingest_incremental`` or a streaming job."""

    spark: SparkSession
    output_dir: str
    roles: Roles = DEFAULT_INGEST_ROLES

    @property
    def path(self) -> str:
        return join_path(self.output_dir, LOAD_FOLDER)

    @property
    def transactions(self) -> DataFrame:
        """The typed rows, conforming to ``transaction_schema``."""
        return self._table(_TRANSACTIONS).select(
            *columns(transaction_schema(self.roles).names)
        )

    @property
    def quarantine(self) -> DataFrame:
        """The raw malformed records that do not match their header."""
        return self._table(_QUARANTINE).select(*_RECORD_KEY, "_quarantined.*")

    @property
    def uploads(self) -> DataFrame:
        """Every upload with its ``Status``, its columns and its rejection reason, if any."""
        return self._table(_UPLOADS).select(*FILE_KEY, "_upload.*")

    @property
    def accepted(self) -> DataFrame:
        return self.uploads.where(has_status(Status.LOADED))

    @property
    def rejected(self) -> DataFrame:
        return self.uploads.where(~has_status(Status.LOADED))

    def _table(self, name: str) -> DataFrame:
        fields = [*transaction_schema(self.roles), *StructType.fromDDL(_DETAIL_SCHEMA)]
        if next_batch_id(self.spark, self.path) > 1:
            committed_batches = get_committed_batches(self.spark, self.path)
            stored_df = read_batches(
                self.spark, self.path, StructType(fields), committed_batches
            )
        else:
            stored_df = self.spark.read.schema(StructType(fields)).parquet(self.path)
        return stored_df.where(F.col(TABLE_COL) == name)


def ingest(
    uploads: Uploads, output_dir: str, roles: Roles = DEFAULT_INGEST_ROLES
) -> Load:
    """Load every upload that has the revenue column, as a new run under ``output_dir``.

    Columns are matched by normalized name and are null where a file lacks them. Duplicate records
    and re-uploads are not deduplicated. Bad files and records do not fail the job.
    """
    with new_run(uploads.spark, output_dir) as run_dir:
        return write_load(uploads, run_dir, roles)


def write_load(uploads: Uploads, run_dir: str, roles: Roles) -> Load:
    """Write the same tables as ``ingest``, as one step of the existing run in ``run_dir``."""
    write_table(
        tag_rows_by_table(uploads, roles), run_dir, LOAD_FOLDER, partition_by=TABLE_COL
    )
    return Load(uploads.spark, run_dir, roles)


def ingest_incremental(
    uploads: Uploads, output_dir: str, roles: Roles = DEFAULT_INGEST_ROLES
) -> int:
    """Append the uploads that are not yet in the upload log and return their count.

    Rows and log entries are committed atomically, so a rerun after any failure loads each upload
    exactly once.
    """
    spark = uploads.spark
    load = Load(uploads.spark, output_dir, roles)
    if glob_paths(spark, join_path(load.path, f"{TABLE_COL}=*")):
        raise FileExistsError(
            f"Refusing to append to {load.path}, which another job wrote"
        )
    batch_id = next_batch_id(spark, load.path)
    is_first_batch = not get_committed_batches(spark, load.path)
    if not is_first_batch:
        uploads = uploads.other_than(load.uploads)
    new_upload_count = uploads.keys().count()
    if new_upload_count or is_first_batch:
        write_table(
            tag_rows_by_table(uploads, roles),
            load.path,
            batch_partition_name(batch_id),
            partition_by=TABLE_COL,
        )
        commit_batch(spark, load.path, batch_id)
    return new_upload_count


def tag_rows_by_table(uploads: Uploads, roles: Roles) -> DataFrame:
    """Return the rows of all three ``Load`` tables, with the target table in ``TABLE_COL``."""
    is_file = is_kind(RowKind.FILE)
    is_malformed = is_quarantined()
    target_table = (
        F.when(is_file, _UPLOADS)
        .when(is_malformed, _QUARANTINE)
        .otherwise(_TRANSACTIONS)
    )
    quarantine_struct = F.struct("file_path", F.col("kind").alias("problem"), "record")
    upload_struct = F.struct(
        "file_path", "uploaded_at", *upload_status_columns(uploads, roles), "columns"
    )
    detail_cols = [
        F.when(is_malformed, quarantine_struct).alias("_quarantined"),
        F.when(is_file, upload_struct).alias("_upload"),
        target_table.alias(TABLE_COL),
    ]
    records = uploads.records().where(is_file | has_column(roles.normalized().revenue))
    masked_df = records.withColumn(
        "fields", F.when(is_kind(RowKind.DATA), F.col("fields"))
    )
    passthrough_cols = [*_RECORD_KEY, *detail_cols]
    return select_typed_fields(
        masked_df, _column_types(roles), passthrough_cols, roles.date_formats
    )


def transaction_schema(roles: Roles) -> StructType:
    """Return the transaction schema: record key, date, product, segments, quantity and revenue."""
    schema = StructType.fromDDL(_KEY_SCHEMA)
    for name, column_type in _column_types(roles).items():
        schema.add(name, _SPARK_TYPES[column_type])
    return schema


def extract_transactions(uploads: Uploads, roles: Roles) -> DataFrame:
    """Return the rows that ``ingest`` would store as transactions, without writing anything."""
    data_df = uploads.records().where(
        is_kind(RowKind.DATA) & has_column(roles.normalized().revenue)
    )
    return select_typed_fields(
        data_df, _column_types(roles), _RECORD_KEY, roles.date_formats
    )


def _column_types(roles: Roles) -> dict[str, ColumnType]:
    roles = roles.normalized()
    types = dict.fromkeys(
        [roles.date, roles.product, *roles.segments], ColumnType.STRING
    )
    types[roles.date] = ColumnType.TIMESTAMP
    types[roles.quantity] = types[roles.revenue] = ColumnType.DOUBLE
    if conflicts := set(_RECORD_KEY) & set(types):
        raise ValueError(
            f"These names are reserved and cannot be roles: {sorted(conflicts)}"
        )
    return types
