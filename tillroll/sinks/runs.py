"""Versioned job output in numbered run directories. Readers use the latest finished run.

A rerun atomically supersedes all previous output by writing its completion marker last. Readers
never see partial results or a mix of tables from different runs, and a failed rerun leaves the
previous result current. Old runs are never deleted; retention is up to the directory's owner.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillroll.storage import join_path, create_marker, list_folder_numbers

_RUN_PREFIX = "run-"
_STARTED, _FINISHED = "_STARTED", "_FINISHED"


@contextmanager
def new_run(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new run directory, which becomes the ``latest_run`` if the block succeeds."""
    run_dir = _run_folder(
        output_dir,
        max(list_folder_numbers(spark, output_dir, _RUN_PREFIX), default=0) + 1,
    )
    create_marker(spark, join_path(run_dir, _STARTED))
    yield run_dir
    create_marker(spark, join_path(run_dir, _FINISHED))


def latest_run(spark: SparkSession, output_dir: str) -> str:
    """Return the latest finished run's directory. Raises ``FileNotFoundError`` if there is none."""
    finished_run_ids = list_folder_numbers(spark, output_dir, _RUN_PREFIX, _FINISHED)
    if not finished_run_ids:
        raise FileNotFoundError(f"No run has finished below {output_dir}")
    return _run_folder(output_dir, max(finished_run_ids))


def _run_folder(output_dir: str, run_id: int) -> str:
    return join_path(output_dir, f"{_RUN_PREFIX}{run_id:06d}")
