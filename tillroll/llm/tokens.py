"""Token ids in Parquet list columns, laid out for selective reads.

A token folder holds two tables. ``tokens`` has one row per document, in ascending id order within
and across its files. ``manifest`` has one row per file, with its id range and global token offset.
Row groups and pages are kept small and indexed, so a query for a few documents skips the other
pages, and a query for only ids and lengths never reads the token column.
"""

import math
import zlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import count_and_maybe_broadcast
from tillroll.llm.encoder import Encoder
from tillroll.llm.text import lengths_to_offsets, slice_batches
from tillroll.storage import join_path

# Parquet writer options for each token id encoding. Version 2 pages delta-encode integers.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary#ids.list.element": "true"},
    "delta": {"parquet.enable.dictionary#ids.list.element": "false"},
}

# Bytes of text tokenized at once. Larger slices have a smaller fraction of distinct words.
_ENCODED_BYTES = 12 << 20
# Maximum factor by which files may shrink below the target size to increase parallelism.
_MAX_FAN_OUT = 32

_TOKENS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = (
    "part int, first_id long, last_id long, documents long, tokens long, start long"
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    encoding: str = "dictionary",
    text_bytes_per_file: int = 64 << 20,
    row_group_bytes: int = 16 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Tokenize every text, append ``end_id`` and write a new token folder.

    ``tokenizer_path`` points to a ``tokenizers`` library file, which is only needed on the driver.
    A null or empty text encodes to just ``end_id``. Null ids sort first, and rows with equal ids
    are ordered by a hash of their text. A small corpus gets smaller files, to use all cores.
    No text is truncated, other columns are ignored, and empty input gives an empty token folder.
    """
    if encoding not in ENCODINGS:
        raise ValueError(
            f"Unknown encoding {encoding!r}; choose one of {', '.join(ENCODINGS)}"
        )
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json, end_id)
        tokens_written = 0
        for batch in slice_batches(batches, _ENCODED_BYTES):
            ids, lengths = encoder.encode(batch["text"])
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            tokens_written += len(ids)

    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_full_files = text_bytes / text_bytes_per_file
    n_cores = spark.sparkContext.defaultParallelism
    n_files = math.ceil(max(n_full_files, min(n_cores, _MAX_FAN_OUT * n_full_files)))
    # Sort before tokenizing, since range partitioning computes its input twice to pick boundaries.
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(n_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
    )
    parquet_options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        # Rows are large, so check the page size every few rows rather than every few hundred.
        "parquet.page.size.row.check.min": 4,
        "parquet.page.size.row.check.max": 64,
    }
    tokens_df = sorted_docs.mapInArrow(encode_texts, _TOKENS_SCHEMA)
    tokens_df.write.options(**parquet_options, **ENCODINGS[encoding]).parquet(
        join_path(folder, "tokens")
    )
    _build_manifest(_read_token_rows(spark, folder)).write.parquet(
        join_path(folder, "manifest")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``doc_id`` with ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Predicate pushdown on the id and column pruning both apply to the Parquet scan.
    """
    part_offsets = count_and_maybe_broadcast(
        read_manifest(spark, folder).select("part", "start")
    )
    tokens_df = _read_token_rows(spark, folder).join(part_offsets, "part")
    return tokens_df.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the per-file manifest. It is written last, so a folder without it is incomplete."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(join_path(folder, "manifest"))


def ids_checksum(ids: Column) -> Column:
    """Compute the CRC-32 of an array of ids encoded as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum_udf(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_numpy()
        checksums = [
            zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(checksums, pa.int64())

    return checksum_udf(ids)


def _read_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(join_path(folder, "tokens"))


def _build_manifest(tokens_df: DataFrame) -> DataFrame:
    part_stats = tokens_df.groupBy("part").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    return part_stats.withColumn(
        "start", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    )
