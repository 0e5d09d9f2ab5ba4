"""Assign documents to shards of near-equal byte size using a fixed number of virtual slots.

Each record is hashed to a stable slot, and a small versioned map assigns slots to shards. When the
corpus drifts or the shard count changes, only a few slots are reassigned and all other records stay
in their shards. Only a bounded number of aggregates is collected to the driver.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import nested_literal, lookup_by_index
from tillroll.storage import join_path, glob_paths, stage_as_parquet

N_SLOTS = 4096
# Target bytes of text per bucket, i.e. per window partition sorted to assign row numbers.
MAX_BUCKET_BYTES = 256 << 20

# Cap on the size-based bucket count. Beyond 64 TiB, buckets grow in size instead of in number.
_MAX_SIZE_BASED_BUCKETS = 1 << 18
_SLOT_MAP_SCHEMA = (
    "version int, n_shards int, shard_of_slot array<int>, spread_texts array<long>"
)


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map.

    ``spread_texts`` holds the hashes of hot texts, whose duplicates exceed the mean shard size.
    """

    version: int
    n_shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]

    def slot(self, doc_id: Column, text_hash: Column) -> Column:
        """Return a record's slot. Identical texts share a slot, but hot texts are salted by id."""
        salted_key = F.when(
            text_hash.isin(self.spread_texts), _record_hash(doc_id, text_hash)
        )
        return F.pmod(
            salted_key.otherwise(text_hash), F.lit(len(self.shard_of_slot))
        ).cast("int")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to ``folder``. Fails if a concurrent writer has already created it."""
        map_df = spark.range(1, numPartitions=1).select(
            nested_literal(asdict(self), _SLOT_MAP_SCHEMA).alias("m")
        )
        map_df.select("m.*").write.parquet(join_path(folder, f"v{self.version:06d}"))


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text plus one separator byte, or 1 for null text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load the given version, by default the latest complete one. Return ``None`` if not found."""
    version_glob = "v*" if version is None else f"v{version:06d}"
    files = glob_paths(spark, join_path(folder, version_glob, "part-*"))
    if not files:
        return None
    return SlotMap(*spark.read.schema(_SLOT_MAP_SCHEMA).parquet(max(files)).first())


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    map_folder: str,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.01,
    lane_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Add a ``shard`` column and a contiguous, zero-based ``position`` within each shard.

    The latest map in ``map_folder`` is rebalanced until shard sizes differ by at most ``tolerance``
    times their mean or no move improves the balance, and is saved as a new version if it changed.
    ``n_slots`` applies to the first version only. Rows are numbered in parallel, in buckets of about
    ``lane_bytes``.

    Rows with the same id and text get consecutive positions in one shard. Null ids and texts are
    hashed like any other value, and a text larger than the mean shard size is not split. Existing
    columns are preserved, except that ``shard`` and ``position`` are overwritten. Empty input
    produces an empty DataFrame and an evenly distributed map.
    """
    if not 1 <= n_shards <= n_slots:
        raise ValueError(
            f"The number of shards must be between 1 and {n_slots}: {n_shards}"
        )
    spark = docs.sparkSession
    text_hash = F.xxhash64(docs["text"])
    records_df = stage_as_parquet(
        docs.select(
            "doc_id",
            text_hash.alias("text_hash"),
            record_size(docs["text"]).alias("size"),
        )
    )
    current_map = load_slot_map(spark, map_folder) or SlotMap(0, 0, [-1] * n_slots, [])
    new_map = replace(
        current_map,
        n_shards=n_shards,
        spread_texts=_find_hot_text_hashes(records_df, n_shards),
    )

    record_slot = new_map.slot(records_df["doc_id"], records_df["text_hash"])
    slot_bytes, slot_rows = _totals(
        records_df, record_slot, len(current_map.shard_of_slot)
    )
    new_map = replace(
        new_map,
        shard_of_slot=rebalance(
            current_map.shard_of_slot, slot_bytes, n_shards, tolerance
        ),
    )
    if new_map != current_map:
        # Include incomplete folders left by failed runs, so their version numbers are not reused.
        version_paths = glob_paths(spark, join_path(map_folder, "v*"))
        latest_version = max(
            (int(path.rpartition("v")[2]) for path in version_paths), default=0
        )
        replace(new_map, version=latest_version + 1).save(spark, map_folder)

    bucketer = _SlotBucketer(slot_rows, slot_bytes, lane_bytes)
    record_bucket = bucketer.lane(
        record_slot, records_df["doc_id"], records_df["text_hash"]
    )
    _, bucket_rows = _totals(records_df, record_bucket, sum(bucketer.counts))
    slot = new_map.slot(docs["doc_id"], text_hash)
    bucket = bucketer.lane(slot, docs["doc_id"], text_hash)
    row_number = F.row_number().over(
        Window.partitionBy(bucket).orderBy(docs["doc_id"], text_hash)
    )
    bucket_offset = lookup_by_index(
        bucketer.first_positions(bucket_rows, new_map), bucket
    )
    shard = lookup_by_index(new_map.shard_of_slot, slot).cast("int")
    return docs.withColumns(
        {"shard": shard, "position": bucket_offset + row_number - 1}
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of ``shard_documents`` to a new folder as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)


def rebalance(
    shard_of_slot: Sequence[int],
    slot_bytes: Sequence[int],
    n_shards: int,
    tolerance: float,
) -> list[int]:
    """Assign slots that have no valid shard, then move slots from larger shards to smaller ones."""
    slots_by_shard = [set() for _ in range(n_shards)]
    unassigned_slots = []
    for slot, shard in enumerate(shard_of_slot):
        if 0 <= shard < n_shards:
            slots_by_shard[shard].add(slot)
        else:
            unassigned_slots.append(slot)
    _assign_slots_greedily(
        [slot for slot in unassigned_slots if slot_bytes[slot]],
        slot_bytes,
        slots_by_shard,
    )
    # Assign empty slots by slot count rather than bytes, so that future data is spread evenly.
    _assign_slots_greedily(
        [slot for slot in unassigned_slots if not slot_bytes[slot]],
        [1] * len(slot_bytes),
        slots_by_shard,
    )

    shard_bytes = [sum(slot_bytes[slot] for slot in slots) for slots in slots_by_shard]
    source_shards = set(range(n_shards))
    while source_shards:
        source, target = max(
            source_shards, key=shard_bytes.__getitem__
        ), shard_bytes.index(min(shard_bytes))
        imbalance = shard_bytes[source] - shard_bytes[target]
        if imbalance <= tolerance * sum(shard_bytes) / n_shards:
            break
        candidate_slots = [
            slot for slot in slots_by_shard[source] if 0 < slot_bytes[slot] < imbalance
        ]
        if not candidate_slots:
            source_shards.remove(source)
            continue
        best_slot = min(
            candidate_slots,
            key=lambda slot: (abs(imbalance - 2 * slot_bytes[slot]), slot),
        )
        slots_by_shard[source].remove(best_slot)
        slots_by_shard[target].add(best_slot)
        shard_bytes[source] -= slot_bytes[best_slot]
        shard_bytes[target] += slot_bytes[best_slot]

    assignments = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [assignments[slot] for slot in range(len(slot_bytes))]


class _SlotBucketer:
    """Splits slots into buckets, so that no window partition sorts an entire hot or very large slot.

    A bucket holds at most about the mean row count per slot and ``lane_bytes`` bytes. The bucket
    count never exceeds twice the slot count plus ``_MAX_SIZE_BASED_BUCKETS``.
    """

    def __init__(
        self, slot_rows: Sequence[int], slot_bytes: Sequence[int], lane_bytes: int
    ):
        target_rows = max(1.0, sum(slot_rows) / len(slot_rows))
        target_bytes = max(1.0, lane_bytes, sum(slot_bytes) / _MAX_SIZE_BASED_BUCKETS)
        self.counts = [
            max(1, math.floor(n_rows / target_rows), math.ceil(n_bytes / target_bytes))
            for n_rows, n_bytes in zip(slot_rows, slot_bytes)
        ]

    def lane(self, slot: Column, doc_id: Column, text_hash: Column) -> Column:
        bucket_in_slot = F.pmod(
            _record_hash(doc_id, text_hash), lookup_by_index(self.counts, slot)
        )
        return (
            lookup_by_index([0, *accumulate(self.counts)], slot) + bucket_in_slot
        ).cast("int")

    def first_positions(
        self, bucket_rows: Sequence[int], slot_map: SlotMap
    ) -> list[int]:
        shard_rows, offsets = [0] * slot_map.n_shards, []
        for shard, n_buckets in zip(slot_map.shard_of_slot, self.counts):
            for n_rows in bucket_rows[len(offsets) : len(offsets) + n_buckets]:
                offsets.append(shard_rows[shard])
                shard_rows[shard] += n_rows
        return offsets


def _find_hot_text_hashes(records_df: DataFrame, n_shards: int) -> list[int]:
    """Return the hashes of duplicated texts whose total size exceeds the mean shard size.

    There are always fewer than ``n_shards`` of them, so they are safe to collect.
    """
    total_bytes = records_df.agg(F.sum("size")).first()[0] or 0
    text_totals_df = records_df.groupBy("text_hash").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    hot_texts_df = text_totals_df.where(
        (F.col("size") > total_bytes // n_shards) & (F.col("n") > 1)
    )
    return sorted(row.text_hash for row in hot_texts_df.collect())


def _totals(
    records_df: DataFrame, group_index: Column, n_groups: int
) -> tuple[list[int], list[int]]:
    """Collect the total bytes and row count for each of a bounded number of groups."""
    byte_counts = [0] * n_groups
    row_counts = [0] * n_groups
    grouped = records_df.select(group_index.alias("cell"), "size").groupBy("cell")
    for index, n_bytes, n_rows in grouped.agg(F.sum("size"), F.count("*")).collect():
        byte_counts[index], row_counts[index] = n_bytes, n_rows
    return byte_counts, row_counts


def _assign_slots_greedily(
    slots: list[int], weights: Sequence[int], slots_by_shard: list[set[int]]
) -> None:
    """Assign each slot, in descending order of weight, to the currently least-loaded shard."""
    load_heap = sorted(
        (sum(weights[slot] for slot in shard_slots), shard)
        for shard, shard_slots in enumerate(slots_by_shard)
    )
    for slot in sorted(slots, key=weights.__getitem__, reverse=True):
        load, shard = load_heap[0]
        slots_by_shard[shard].add(slot)
        heapq.heapreplace(load_heap, (load + weights[slot], shard))


def _record_hash(doc_id: Column, text_hash: Column) -> Column:
    return F.xxhash64(doc_id.cast("long"), text_hash)
