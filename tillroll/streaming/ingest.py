"""Watch a folder and append each new upload's rows to the transaction table exactly once.

Uploads are parsed as in the batch job and written to the same three tables. Ingestion is stateless
and has no watermark, so late uploads are never dropped.

An upload table is read with Structured Streaming, whose file sink commits each micro-batch to all
three tables atomically. A drop folder of raw files is polled instead, because Spark's file source
tracks files by path only, so it would miss re-uploads, and it cannot read a file in blocks.
"""

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.amounts import round_to_cents, total
from tillroll.functions.labels import month_label
from tillroll.operators.roles import RoleColumns, Roles
from tillroll.plans.ingest import (
    LOAD_FOLDER,
    TABLE_COL,
    DEFAULT_INGEST_ROLES,
    Load,
    ingest_incremental,
    tag_rows_by_table,
)
from tillroll.sources.folders import uploads_in_folder
from tillroll.sources.uploads import CSV_UPLOAD_SCHEMA, Uploads, uploads_in_table
from tillroll.storage import join_path, glob_paths, require_path

FILES_PER_BATCH = 1_000
CHECKPOINT_FOLDER = "stream_progress"
UNDATED = "undated"


def watch_table(
    spark: SparkSession,
    path: str,
    *,
    schema: str = CSV_UPLOAD_SCHEMA,
    sheet: str | int = 0,
    files_per_batch: int = FILES_PER_BATCH,
) -> Uploads:
    """Stream the Parquet files that arrive in the folder of an upload table."""
    require_path(spark, path)
    stream_df = spark.readStream.load(
        str(path),
        "parquet",
        schema,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        # By default, Spark ignores files that are more than a week older than the newest file.
        maxFileAge="36500d",
    )
    return uploads_in_table(stream_df, sheet=sheet)


def watch_folder(
    spark: SparkSession,
    path: str,
    output_dir: str,
    roles: Roles = DEFAULT_INGEST_ROLES,
    *,
    sheet: str | int = 0,
    every: float | None = None,
) -> Iterator[int]:
    """Poll a drop folder and append new files to the ``Load`` in ``output_dir``.

    Yields the number of new uploads after each poll. Polls once by default, or indefinitely with
    ``every`` seconds between polls. Files are identified by path, size and modification time, so a
    re-uploaded file is ingested again. Senders should move completed files into the folder rather
    than write them in place.
    """
    while True:
        yield ingest_incremental(
            uploads_in_folder(spark, path, sheet=sheet), output_dir, roles
        )
        if every is None:
            return
        time.sleep(every)


def start_ingest(
    uploads: Uploads,
    output_dir: str,
    roles: Roles = DEFAULT_INGEST_ROLES,
    every: float | None = None,
) -> StreamingQuery:
    """Append a ``watch_table`` stream to the ``Load`` in ``output_dir``, resuming from checkpoint.

    If ``every`` is set, the query keeps running with that trigger interval in seconds. Otherwise,
    it processes the currently available data and stops.
    """
    table_path = join_path(output_dir, LOAD_FOLDER)
    checkpoint_path = join_path(output_dir, CHECKPOINT_FOLDER)
    if glob_paths(uploads.spark, table_path) and not glob_paths(
        uploads.spark, checkpoint_path
    ):
        # Batch IDs would restart, so the sink would skip new batches as already committed.
        raise FileExistsError(
            f"Refusing to append to {table_path} without its saved progress"
        )
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    writer = tag_rows_by_table(uploads, roles).writeStream.trigger(**trigger)
    return writer.start(
        table_path, "parquet", partitionBy=TABLE_COL, checkpointLocation=checkpoint_path
    )


def ingest_available(
    uploads: Uploads, output_dir: str, roles: Roles = DEFAULT_INGEST_ROLES
) -> Load:
    """Ingest all uploads that have arrived since the last run, then stop."""
    start_ingest(uploads, output_dir, roles).awaitTermination()
    return Load(uploads.spark, output_dir, roles)


def summarize_monthly_ingest(load: Load) -> DataFrame:
    """Aggregate file, row and order counts and revenue by sale month (``undated`` if unknown)."""
    transactions_df = load.transactions
    role_cols = RoleColumns(transactions_df, load.roles.normalized())
    per_file_df = transactions_df.groupBy(
        F.last_day(role_cols.day).alias("month_end"), "file_id"
    ).agg(
        F.count("*").alias("row_count"),
        F.count(role_cols.revenue).alias("num_orders"),
        total(role_cols.revenue).alias("total_revenue"),
    )
    sale_month = F.coalesce(month_label(F.col("month_end")), F.lit(UNDATED))
    return per_file_df.groupBy(sale_month.alias("sale_month")).agg(
        F.count("*").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        F.sum("num_orders").alias("num_orders"),
        round_to_cents(total(F.col("total_revenue"))).alias("total_revenue"),
    )
