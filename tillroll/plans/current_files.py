"""An incrementally loaded transaction table in which a re-uploaded file supersedes its old version.

    transactions/_batch=N   the rows written by batch N
    register/_batch=N       every upload processed by batch N, accepted or rejected
    obsolete/_batch=N       tombstones for the versions batch N superseded or the files it compacted

Storage is append-only. Readers filter out obsolete data, and a batch is visible only once its
register partition has the commit marker, so a failure at any step leaves the table unchanged.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.frames import broadcast_if_small, columns
from tillroll.functions.amounts import round_to_cents, total
from tillroll.operators.roles import RoleColumns, Roles
from tillroll.plans.ingest import (
    DEFAULT_INGEST_ROLES,
    transaction_schema,
    extract_transactions,
)
from tillroll.sinks.batches import (
    BATCH_COL,
    commit_batch,
    get_committed_batches,
    next_batch_id,
    batch_partition_name,
    read_batches,
)
from tillroll.sinks.tables import write_table
from tillroll.sources.audits import upload_status_columns
from tillroll.sources.layout import (
    FILE_KEY,
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    Status,
    has_status,
)
from tillroll.sources.uploads import Uploads
from tillroll.storage import join_path

_DATA_FILE_COL = "_data_file"
_OBSOLETE_SCHEMA = f"file_source string, file_id bigint, {_DATA_FILE_COL} string"
_REGISTRY_SCHEMA = f"{IDENTITY_SCHEMA}, status string, reason string"


class CurrentFilesTable:
    """A table of the rows in the current version of each file path. Supports one writer at a time.

    The current version is the accepted upload with the latest ``uploaded_at``, with ties broken by
    the highest ``file_id``. Load order therefore does not matter, and a rejected upload never
    supersedes another version.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, roles: Roles = DEFAULT_INGEST_ROLES
    ):
        self._spark = spark
        self._roles = roles.normalized()
        self._rows_path = join_path(table_dir, "transactions")
        self._register_path = join_path(table_dir, "register")
        self._obsolete_path = join_path(table_dir, "obsolete")

    @property
    def transactions(self) -> DataFrame:
        """The rows of the current versions, as of the latest commit."""
        stored_df, obsolete_df = self._snapshot()
        current_df = stored_df.join(obsolete_df, list(FILE_KEY), "left_anti")
        return current_df.select(*columns(transaction_schema(self._roles).names))

    @property
    def register(self) -> DataFrame:
        """Every upload processed so far, with its ``Status``."""
        schema = StructType.fromDDL(_REGISTRY_SCHEMA)
        return read_batches(self._spark, self._register_path, schema, self._committed())

    def load(self, uploads: Uploads, batches: int = 1) -> int:
        """Load the uploads that are not yet in the register and return their count.

        With multiple ``batches``, ascending ranges of ``file_id`` are committed sequentially, so an
        interrupted backfill keeps its progress.
        """
        if batches < 1:
            raise ValueError(f"There must be at least one batch, not {batches}")
        if self._committed():
            uploads = uploads.other_than(self.register)
        quantiles = F.percentile_approx(
            "file_id", [n / batches for n in range(1, batches + 1)]
        )
        new_upload_count, upper_bounds = (
            uploads.keys().agg(F.count("*"), quantiles).first()
        )
        if new_upload_count:
            for predicate in _id_range_predicates(sorted(set(upper_bounds))[:-1]):
                self._load_batch(uploads.where(predicate))
        return new_upload_count

    def compact(self) -> DataFrame:
        """Copy the current rows out of data files that also contain superseded rows.

        Returns the paths of those files, relative to ``transactions``. Subsequent readers do not
        need them, so the table's owner may delete them. All other data files remain in use.
        """
        batch_id, (stored_df, obsolete_df) = self._next_batch(), self._snapshot()
        stale_files = (
            stored_df.join(obsolete_df, list(FILE_KEY), "left_semi")
            .select(_DATA_FILE_COL)
            .distinct()
        )
        compacted_files = write_table(
            stale_files, self._obsolete_path, batch_partition_name(batch_id)
        )
        affected_df = stored_df.join(
            broadcast_if_small(compacted_files, compacted_files.count()),
            _DATA_FILE_COL,
            "left_semi",
        )
        current_df = affected_df.join(obsolete_df, list(FILE_KEY), "left_anti").drop(
            _DATA_FILE_COL, BATCH_COL
        )
        write_table(current_df, self._rows_path, batch_partition_name(batch_id))
        write_table(
            self.register.drop(BATCH_COL).limit(0),
            self._register_path,
            batch_partition_name(batch_id),
        )
        commit_batch(self._spark, self._register_path, batch_id)
        return compacted_files.toDF("path")

    def summary(self) -> DataFrame:
        """Return each file path's current version, version count, row and order counts and revenue."""
        transactions = self.transactions
        revenue = RoleColumns(transactions, self._roles).revenue
        measures = {
            "row_count": F.count("*"),
            "num_orders": F.count(revenue),
            "total_revenue": round_to_cents(total(revenue)),
        }
        file_totals = transactions.groupBy(*FILE_KEY).agg(
            *(m.alias(name) for name, m in measures.items())
        )
        current_versions = (
            self.register.where(has_status(Status.LOADED))
            .groupBy("file_path")
            .agg(
                F.max(_version_struct()).alias("current"),
                F.count("*").alias("versions"),
            )
            .select("file_path", "versions", "current.*")
        )
        zero_filled_cols = [F.coalesce(name, F.lit(0)).alias(name) for name in measures]
        joined_df = current_versions.join(file_totals, list(FILE_KEY), "left")
        return joined_df.select("file_path", "file_id", "versions", *zero_filled_cols)

    def _load_batch(self, uploads: Uploads) -> None:
        batch_id = self._next_batch()
        register = self.register
        status_df = uploads.files().select(
            *IDENTITY_COLUMNS, *upload_status_columns(uploads, self._roles)
        )
        new_entries = write_table(
            status_df, self._register_path, batch_partition_name(batch_id)
        )
        register = register.unionByName(
            new_entries.withColumn(BATCH_COL, F.lit(batch_id))
        )

        superseded_keys = _find_superseded_versions(batch_id, register).select(
            *FILE_KEY
        )
        superseded_df = write_table(
            superseded_keys, self._obsolete_path, batch_partition_name(batch_id)
        )
        new_rows = extract_transactions(uploads, self._roles).join(
            broadcast_if_small(superseded_df, superseded_df.count()),
            list(FILE_KEY),
            "left_anti",
        )
        write_table(new_rows, self._rows_path, batch_partition_name(batch_id))
        commit_batch(self._spark, self._register_path, batch_id)

    def _committed(self) -> set[int]:
        return get_committed_batches(self._spark, self._register_path)

    def _next_batch(self) -> int:
        return next_batch_id(
            self._spark, self._register_path, self._obsolete_path, self._rows_path
        )

    def _snapshot(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the active data files and the tombstones, as of the same commit."""
        spark = self._spark
        committed_batches = self._committed()
        tombstones = read_batches(
            spark,
            self._obsolete_path,
            StructType.fromDDL(_OBSOLETE_SCHEMA),
            committed_batches,
        )
        obsolete_df = broadcast_if_small(tombstones, tombstones.count())
        rows = read_batches(
            spark, self._rows_path, transaction_schema(self._roles), committed_batches
        )
        rows_with_path = rows.withColumn(
            _DATA_FILE_COL, F.substring_index("_metadata.file_path", "/", -2)
        )
        return (
            rows_with_path.join(obsolete_df, _DATA_FILE_COL, "left_anti"),
            obsolete_df,
        )


def _version_struct() -> Column:
    """Return a struct that orders the versions of a path and includes their source and batch."""
    return F.struct("uploaded_at", "file_id", "file_source", BATCH_COL)


def _find_superseded_versions(batch_id: int, register: DataFrame) -> DataFrame:
    """Return the previously current or newly added versions that are outdated as of ``batch_id``."""
    accepted_df = register.where(has_status(Status.LOADED)).withColumn(
        "version", _version_struct()
    )
    is_earlier_batch = F.col(BATCH_COL) < batch_id
    latest_df = accepted_df.groupBy("file_path").agg(
        F.max("version").alias("current"),
        F.max(F.when(is_earlier_batch, F.col("version"))).alias("previous"),
    )
    # Group by version instead of joining on path to avoid skew from frequently re-uploaded paths.
    candidates = latest_df.selectExpr(
        "stack(2, current, true, previous, false) AS (version, stays)"
    )
    new_versions = accepted_df.where(~is_earlier_batch).selectExpr(
        "version", "false AS stays"
    )
    flagged_versions = (
        candidates.union(new_versions)
        .groupBy("version")
        .agg(F.bool_or("stays").alias("stays"))
    )
    return flagged_versions.where("version IS NOT NULL AND NOT stays").select(
        "version.*"
    )


def _id_range_predicates(boundaries: list[int]) -> Iterator[str]:
    """Yield SQL predicates that split all file IDs into ranges at the inclusive upper ``boundaries``."""
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        lower_predicate = "true" if lower_bound is None else f"file_id > {lower_bound}"
        yield (
            lower_predicate
            if upper_bound is None
            else f"{lower_predicate} AND file_id <= {upper_bound}"
        )
