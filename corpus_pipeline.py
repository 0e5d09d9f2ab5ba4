"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. All stages preserve their input columns,
accept nulls in any column, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.mixing import plan_mix
from tillroll.llm.quality import filter_by_quality_score
from tillroll.llm.queries import N_SHARDS, quality_model, source_weights
from tillroll.llm.sharding import shard_documents
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.queries.tables import read_table
from tillroll.storage import new_work_folder, stage_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return filter_by_quality_score(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, with the smallest ID. Texts with no words form a cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each row up to three times with the same ID."""
    return plan_mix(docs, source_weights(docs)).sample(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``position``. Duplicate rows get distinct positions."""
    return shard_documents(docs, N_SHARDS, new_work_folder(spark, "slot-map"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir))
    return docs
