"""Shared work folders, checkpoints and path validation for any Hadoop-compatible file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{}]")
_HIDDEN_NAME = re.compile(r"/(?!_SUCCESS$|_temporary$|[^/]*\.crc$)[_.][^/]*$")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. On a cluster, a local temporary
    folder would be invisible to the other machines and would vanish with its executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so later reads can prune columns and partitions.

    The table is deleted when the application ends.
    """
    location = create_scratch_folder(df.sparkSession, "staged")
    df.write.parquet(location, mode="append", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage_as_parquet``, but delete the table on context exit. Use for large tables."""
    spark = df.sparkSession
    location = create_scratch_folder(spark, "staged")
    try:
        df.write.parquet(location, mode="append")
        yield spark.read.schema(df.schema).parquet(location)
    finally:
        file_system, path = _resolve_hadoop_path(spark, location)
        file_system.delete(path, True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a ``new_work_folder`` that is deleted when the application ends."""
    location = new_work_folder(spark, prefix)
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def join_path(folder: str, *segments: str) -> str:
    """Join path segments with ``/``, which works for both URLs and local paths."""
    return "/".join([str(folder).rstrip("/"), *segments])


def new_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path for a new output. Raises ``FileExistsError`` if it already exists."""
    location = join_path(folder, name)
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(f"Refusing to replace {location}")
    return location


def list_folder_numbers(
    spark: SparkSession, parent: str, prefix: str, *marker: str
) -> set[int]:
    """Return the numeric suffixes of subfolders named ``<prefix><number>``.

    If ``marker`` path segments are given, include only subfolders that contain that path.
    """
    escaped_parent = _GLOB_SYNTAX.sub(r"\\\g<0>", str(parent))
    paths = glob_paths(spark, join_path(escaped_parent, f"{prefix}*", *marker))
    suffixes = (
        path.split("/")[-1 - len(marker)].removeprefix(prefix) for path in paths
    )
    return {int(suffix) for suffix in suffixes if suffix.isdecimal()}


def require_output_outside_input(
    spark: SparkSession, output_dir: str, input_path: str
) -> None:
    """Raise ``ValueError`` if ``output_dir`` is ``input_path`` or is nested inside it."""

    def qualify_path(location: str) -> str:
        file_system, path = _resolve_hadoop_path(spark, location)
        return join_path(file_system.makeQualified(path).toString(), "")

    if qualify_path(output_dir).startswith(qualify_path(input_path)):
        raise ValueError(
            f"The output folder {output_dir} lies inside the input {input_path}"
        )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a path or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def require_path(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` if a path or glob pattern has no matches."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    if not file_system.globStatus(path):
        raise FileNotFoundError(f"Input path does not exist: {pattern}")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file rather than a folder or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def get_scan_files(scan_df: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame with the ``url`` of each input file of a scan, and the file count.

    Avoids ``DataFrame.inputFiles``, which makes one Py4J call per file.
    """
    spark = scan_df.sparkSession
    urls = scan_df._jdf.inputFiles()
    dataset = spark._jsparkSession.createDataset(
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(urls),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    return DataFrame(dataset.toDF(), spark).toDF("url"), len(urls)


def list_hidden_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URLs of files and folders that Spark skips for starting with ``_`` or ``.``.

    Excludes Spark's own writer artifacts: ``_SUCCESS``, ``_temporary`` and ``.crc`` files.
    """
    file_system, root = _resolve_hadoop_path(spark, pattern)

    def glob_status(glob: str, *name_filter: object) -> Sequence:
        return file_system.globStatus(root.suffix(glob), *name_filter) or []

    # Spark reads an explicitly specified folder even if its name is hidden.
    root_matches = glob_status(
        "", getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")("[_.]*")
    )
    hidden_statuses = [status for status in root_matches if status.isFile()]
    level_glob = ""
    while len(glob_status(f"{level_glob}/*")):
        hidden_statuses += glob_status(f"{level_glob}/[_.]*")
        level_glob += "/[!_.]*"
    urls = (status.getPath().toUri().toString() for status in hidden_statuses)
    return [url for url in urls if _HIDDEN_NAME.search(url)]


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def copy_single_part_file(spark: SparkSession, table_path: str, location: str) -> None:
    """Copy the only part file of a small table, failing if ``location`` already exists."""
    source_file_system, folder = _resolve_hadoop_path(spark, table_path)
    paths = (status.getPath() for status in source_file_system.listStatus(folder))
    (part_file,) = (path for path in paths if path.getName().startswith("part-"))
    file_system, path = _resolve_hadoop_path(spark, location)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        source_file_system,
        part_file,
        file_system,
        path,
        False,
        False,
        file_system.getConf(),
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
