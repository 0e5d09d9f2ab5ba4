"""SparkSession setup for the CLI.

Library functions work with any session. This configuration only improves performance.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Delete checkpoints once they are no longer referenced by a DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single report exceeds the default codegen cache size of 100 classes, and class loader
    # isolation would recompile every class for each session cloned by a streaming query.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    master: str | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session using ``SPARK_CONFIG``. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SPARK_CONFIG, **(extra_config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
