"""Mix sources to target weights by capped water-filling.

A word budget is allocated across sources by weight. Any source that would exceed ``max_epochs`` is
capped and its excess is redistributed, until no source is over its cap. Each document is then
sampled once per full epoch of its source, plus once more if its seeded hash is below the source's
cutoff. Cutoffs are exact quantiles, so each source is within half a document of its target.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.frames import null_safe_join
from tillroll.llm.corpus import count_and_maybe_broadcast
from tillroll.llm.skew import join_skewed
from tillroll.llm.text import word_count
from tillroll.storage import stage_as_parquet

# Sampling hashes have 62 bits. Bucketing by the top 12 means only one bucket per source is sorted.
_BUCKET_SHIFT = 50


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: ``source_size``, ``target``, full ``epochs`` and ``cutoff`` per ``source``."""

    sources: DataFrame
    seed: int

    def quotas(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``size``, ``source_size``, ``target`` and ``copies``."""
        joined, copies = self._with_copies(docs)
        return joined.select(
            docs["doc_id"],
            word_count(docs["text"]).alias("size"),
            self.sources["source_size"],
            self.sources["target"],
            copies.alias("copies"),
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs`` repeated its planned number of times."""
        joined, copies = self._with_copies(docs)
        return joined.select(
            F.inline(F.array_repeat(F.struct(docs["*"]), copies.cast("int")))
        )

    def _with_copies(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        joined = join_skewed(docs, self.sources, ["source"], ["doc_id", "text"])
        below_cutoff = _sampling_hash(docs, self.seed) < self.sources["cutoff"]
        return joined, self.sources["epochs"] + below_cutoff.cast("long")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, by ``source`` and ``weight``.

    Duplicate weights for a source are summed. Sources with no positive weight or no words are
    excluded. If the caps make the budget unreachable, every source stops at its cap. Null and empty
    texts have size 0 and are sampled like any other; duplicate rows share a sampling hash. A null
    source is treated as its own source, and texts are never split, regardless of length. Other
    columns are ignored, and empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError(
            "Neither the budget nor the maximum number of epochs can be negative"
        )
    hashed_docs = stage_as_parquet(
        docs.select(
            "source",
            _sampling_hash(docs, seed).alias("draw"),
            word_count(docs["text"]).alias("size"),
        )
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = stage_as_parquet(
        hashed_docs.select("source", "size", F.lit(0.0).alias("weight"))
        .union(weights.select("source", F.lit(0), weight))
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = _allocate_targets(sources, budget_share, max_epochs).withColumn(
        "epochs", epochs
    )
    cutoffs = _compute_cutoffs(hashed_docs, targets).toDF("cut_source", "cutoff")
    source_plans = targets.join(
        cutoffs, F.expr("source <=> cut_source"), "left"
    ).select(
        "source",
        "source_size",
        "target",
        "epochs",
        F.coalesce("cutoff", F.lit(0)).alias("cutoff"),
    )
    return MixPlan(stage_as_parquet(source_plans), seed)


def _sampling_hash(docs: DataFrame, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 2
    )


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Set word targets by raising the words per unit of weight until no new source is capped."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget_share
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _compute_cutoffs(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash cutoff that selects enough words to fill each source's fractional epoch."""

    def preceding_words(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    remainders = targets.selectExpr("source", "target - epochs * source_size AS wanted")
    bucketed = hashed_docs.withColumn("bucket", F.shiftright("draw", _BUCKET_SHIFT))
    bucket_sizes = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    cutoff_buckets = stage_as_parquet(
        null_safe_join(bucket_sizes, count_and_maybe_broadcast(remainders), ["source"])
        .withColumn("wanted", F.col("wanted") - preceding_words("bucket"))
        .where("wanted > 0 AND wanted <= size")
        .drop("size")
    )
    candidates = (
        null_safe_join(
            bucketed, count_and_maybe_broadcast(cutoff_buckets), ["source", "bucket"]
        )
        .groupBy("source", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "too_much", preceding_words("draw") + F.col("size") / 2 > F.col("wanted")
        )
    )
    min_excluded_hash = F.min(F.when(F.col("too_much"), F.col("draw")))
    return candidates.groupBy("source").agg(
        F.coalesce(min_excluded_hash, F.max("draw") + 1)
    )
