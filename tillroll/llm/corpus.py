"""Document keys, and helpers to join results and labels to documents without shuffling text."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.frames import broadcast_if_small
from tillroll.storage import stage_as_parquet

# Ids may be null or duplicated, so the document key also includes a hash of the text.
DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash long"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return the ``DOC_KEY`` columns and ``text`` of every document."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )


def count_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Count a staged table of narrow rows and add a broadcast hint if it is small enough."""
    return broadcast_if_small(df, df.count())


def doc_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    """Build the join condition between documents and a table keyed by ``DOC_KEY``."""
    hash_matches = F.xxhash64(docs["text"]) == keys["text_hash"]
    return docs["doc_id"].eqNullSafe(keys["doc_id"]) & hash_matches


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``keys``."""
    excluded_keys = count_and_maybe_broadcast(
        stage_as_parquet(keys.select(*DOC_KEY).distinct())
    )
    return docs.join(
        excluded_keys, doc_join_condition(docs, excluded_keys), "left_anti"
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labels and return their distinct (``text``, ``label``) pairs.

    Labels are sampled by a hash of their id, so the result is deterministic. Labels that are not
    0 or 1, or have a null id, are ignored. Pairs are deduplicated because a text that makes up a
    third of the corpus would otherwise dominate the model.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("double").isin(0, 1)
    )
    # Downsample before the limit, or every partition would send ``max_rows`` rows to a single task.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    sampled = (
        valid_labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where(sample_key < 2 * max_rows)
        .orderBy(sample_key, "doc_id", "label")
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled, max_rows), "doc_id"
    )
    return examples.select("text", "label").distinct()


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of any size, passed to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_by_index(values: Sequence[int], index: Column) -> Column:
    """Look up each row's ``index`` in a constant list."""
    return F.get(nested_literal(values, "array<long>"), index)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files when it finishes instead of at a later garbage collection.

    Intended for steps that each write a staged table, so the shuffle files are never reused.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)
