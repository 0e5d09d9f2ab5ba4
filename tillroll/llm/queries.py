"""Queries that run each operator with its production settings on the tables in a data folder.

The folder contains ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark``
(``item_id``, ``text``). Results contain hashes instead of full texts, so runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    mixing,
    outliers,
    pii,
    quality,
    sharding,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from tillroll.llm.pii_candidates import PII_TYPES
from tillroll.llm.pii_examples import generate_annotated_examples
from tillroll.operators.ranking import POSITION_COL, with_row_number
from tillroll.queries.tables import read_table
from tillroll.storage import join_path, new_work_folder, stage_as_parquet

N_SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

# (number of folds, index of the held-out fold) for each classifier.
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and its base rule and outlier check results."""
    return outliers.apply_quality_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a hash of each document's ``certain`` PII spans, plus all its spans."""

    def serialise_spans_sql(spans_sql: str) -> str:
        by_kind_sql = f"flatten(transform(array{PII_TYPES}, kind -> filter({spans_sql}, s -> s.kind = kind)))"
        return f"array_join(transform({by_kind_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    model = pii.fit_span_model(generate_annotated_examples(spark))
    certain_spans_sql = "filter(spans, s -> s.certain)"
    return pii.detect_pii(read_table(spark, sf_dir, "documents"), model).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({certain_spans_sql}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_TYPES
        ),
        f"sha2({serialise_spans_sql(certain_spans_sql)}, 256) AS base_sha256",
        f"{serialise_spans_sql('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = read_table(spark, sf_dir, "documents")
    score = quality_model(spark, sf_dir).score(docs["text"])
    return _build_predictions(docs, score, QUALITY_FOLD, quality.QUALITY_THRESHOLD)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id in its group of near duplicates."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return word counts from substring deduplication and a hash of each remaining text."""
    return substrings.remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and its position in it as ``slot``, balancing shards by bytes."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "text",
        sharding.record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.shard_documents(
        docs, N_SHARDS, new_work_folder(spark, "slot-map")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_files(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then read back each one's offset, length and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = join_path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = new_work_folder(spark, "tokens")
    tokens.write_tokens(
        read_table(spark, sf_dir, "documents"), output_dir, tokenizer_path, END_ID
    )
    return tokens.read_tokens(spark, output_dir).select(
        "doc_id",
        "start",
        "n_tokens",
        tokens.ids_checksum(F.col("ids")).alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    quotas_df = mixing.plan_mix(docs, source_weights(docs)).quotas(docs)
    return quotas_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(~_is_held_out(*TOXICITY_FOLD))
    score = toxicity.fit_toxicity_model(docs, labels).score(docs["text"])
    return _build_predictions(docs, score, TOXICITY_FOLD, toxicity.TOXICITY_THRESHOLD)


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all overlaps between documents and benchmark items, omitting clean documents."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark).drop("text_hash")


def quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the folder's labels, excluding the held-out fold."""
    labels = read_table(spark, sf_dir, "labels").where(~_is_held_out(*QUALITY_FOLD))
    return quality.fit_quality_model(read_table(spark, sf_dir, "documents"), labels)


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign the cyclic weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources_df = stage_as_parquet(docs.select("source").distinct())
    order_by = [F.col("source").asc_nulls_last()]
    numbered_df = with_row_number(sources_df, order_by, group_rows=sources_df.count())
    return numbered_df.select(
        "source", ((F.col(POSITION_COL) - 1) % 3 + 1).alias("weight")
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _build_predictions(
    docs: DataFrame, score: Column, fold_spec: tuple[int, int], threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", _is_held_out(*fold_spec).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
