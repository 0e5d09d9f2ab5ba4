"""Near-duplicate detection using SimHash (Charikar, 2002) and an exact, tiled Hamming distance search.

A tile holds distinct fingerprints with the same popcount. Two tiles are compared exhaustively, using
XOR and bit count, unless their popcounts differ by more than the radius.

To keep the work linear in corpus size, tiles are grouped into LSH buckets (the ``zone`` column).
Fingerprints within the radius match on at least one of ``radius + 1`` bit bands, so bucketing by
each band's value misses no pairs. Skewed buckets are split by a salt (the ``part`` column), and each
pair of tiles is processed as a separate row.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, spanning_forest_edges
from tillroll.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    with_doc_key,
    doc_join_condition,
    count_and_maybe_broadcast,
    exclude_documents,
)
from tillroll.llm.skew import join_skewed
from tillroll.llm.text import slice_batches
from tillroll.storage import stage_as_parquet

HASH_SEED = 42

# Target number of fingerprints per salted LSH bucket, which also limits the size of a tile.
ZONE_SIZE = 8192

# Comparisons per vectorised block, small enough for the results to fit in the CPU cache.
_BLOCK_CELLS = 1 << 16


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``DOC_KEY`` and 64-bit SimHash ``fingerprint`` of each document.

    ASCII letters are lower-cased, and every shingle, including duplicates, is hashed with XXH64. A
    bit is set if a strict majority of the hashes have it set, so ties give 0. A text shorter than
    ``shingle_words`` is treated as one shingle, and a text with no words has the fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].fill_null("").cast(pa.large_binary()).to_pylist()
            fingerprint_bytes = b"".join(
                _compute_simhash(text, shingle_words) for text in texts
            )
            fingerprints = pa.array(np.frombuffer(fingerprint_bytes, np.int64))
            yield batch.select(list(DOC_KEY)).append_column("fingerprint", fingerprints)

    return with_doc_key(docs).mapInArrow(
        fingerprint_batches, f"{DOC_KEY_SCHEMA}, fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's ``DOC_KEY``, ``fingerprint``, ``component_id`` and ``represents`` flag.

    Groups are connected components of fingerprints within Hamming distance ``radius``, so all texts
    with no words fall into one group. ``represents`` marks the group's representative: the document
    with the smallest id, which is also the ``component_id``. Null ids sort last and ties are broken
    by text hash; rows with the same id and hash get the same result. Texts are not truncated, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    fingerprints_df = stage_as_parquet(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY)
    distinct_df = stage_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    components_df = connected_components(find_near_duplicate_edges(distinct_df, radius))
    duplicates_df = stage_as_parquet(
        distinct_df.join(
            count_and_maybe_broadcast(components_df).toDF("fingerprint", "leader"),
            "fingerprint",
            "left",
        )
        .where("leader IS NOT NULL OR copies > 1")
        .select(
            "fingerprint", "first", F.coalesce("leader", "fingerprint").alias("leader")
        )
    )
    representatives_df = stage_as_parquet(
        duplicates_df.groupBy("leader").agg(F.min("first").alias("first"))
    )
    members_df = join_skewed(
        duplicates_df.drop("first"), representatives_df, ["leader"], ["fingerprint"]
    )
    membership_df = stage_as_parquet(members_df.drop("leader"))
    representative_key = F.coalesce("first", sort_key)
    return join_skewed(
        fingerprints_df, membership_df, ["fingerprint"], DOC_KEY, "left"
    ).select(
        *DOC_KEY,
        "fingerprint",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == sort_key).alias("represents"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    If several rows share the representative's id and text, an arbitrary one is kept.
    """
    duplicate_keys_df = stage_as_parquet(
        near_duplicate_groups(docs, shingle_words, radius)
        .groupBy(*DOC_KEY, "represents")
        .count()
        .where("NOT represents OR count > 1")
    )
    unique_df = exclude_documents(docs, duplicate_keys_df)
    tied_keys_df = duplicate_keys_df.where("represents")
    if not tied_keys_df.count():
        return unique_df
    tied_keys_df = count_and_maybe_broadcast(tied_keys_df)
    exact_duplicates_df = docs.join(
        tied_keys_df, doc_join_condition(docs, tied_keys_df), "left_semi"
    )
    return unique_df.union(exact_duplicates_df.dropDuplicates(["doc_id", "text"]))


def find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, bucket_size: int = ZONE_SIZE
) -> DataFrame:
    """Return ``left``/``right`` edges that connect all fingerprints within Hamming distance ``radius``.

    ``distinct_df`` must be materialised and have one row per ``fingerprint``. Each task reduces its
    edges to a spanning forest, so a dense group does not produce a quadratic number of pairs.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"The radius must be between 0 and 63 bits: {radius}")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edge_arrays = [
                _find_edges_within_radius(
                    left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
                )
                for left_tile, right_tile in zip(batch["tile"], batch["other"])
            ]
            edges = spanning_forest_edges(np.concatenate(edge_arrays))
            yield pa.record_batch({"left": edges[:, 0], "right": edges[:, 1]})

    tiles_df = stage_as_parquet(_build_tiles(distinct_df, radius, bucket_size))
    replicated_tiles_df = (
        tiles_df.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(radius))))
        .withColumn(
            "partner", F.explode(F.expr("sequence(IF(step = 0, part, 0), parts - 1)"))
        )
        .selectExpr(
            "band", "zone", "ones + step AS ones", "partner AS part", "tile AS other"
        )
    )
    tile_pairs_df = tiles_df.join(
        replicated_tiles_df, ["band", "zone", "ones", "part"]
    ).select("tile", "other")
    return tile_pairs_df.mapInArrow(compare_tiles, "left long, right long")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _build_tiles(distinct_df: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    n_buckets = max(1, math.ceil(distinct_df.count() / bucket_size))
    band_width = 64 // (radius + 1)
    bands = [
        F.shiftrightunsigned(
            F.shiftleft("fingerprint", band * band_width), 64 - band_width
        )
        for band in range(radius + 1)
    ]
    buckets = F.array(
        *(F.pmod(F.xxhash64(band_value), F.lit(n_buckets)) for band_value in bands)
    )
    bucketed_df = distinct_df.select(
        "fingerprint", F.posexplode(buckets).alias("band", "zone")
    )
    n_salts = (
        F.greatest(F.lit(1), F.round(F.count("*") / bucket_size))
        .cast("long")
        .alias("parts")
    )
    salt_counts_df = stage_as_parquet(bucketed_df.groupBy("band", "zone").agg(n_salts))
    salt = F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
    return (
        bucketed_df.join(count_and_maybe_broadcast(salt_counts_df), ["band", "zone"])
        .groupBy(
            "band", "zone", "parts", salt, F.bit_count("fingerprint").alias("ones")
        )
        .agg(F.collect_list("fingerprint").alias("tile"))
    )


def _find_edges_within_radius(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> np.ndarray:
    edge_arrays = []
    for block in np.array_split(
        left_tile, math.ceil(len(left_tile) * len(right_tile) / _BLOCK_CELLS)
    ):
        hamming_distances = np.bitwise_count(
            (block[:, None] ^ right_tile).view(np.uint64)
        )
        rows, columns = np.divmod(
            np.flatnonzero(hamming_distances <= radius), len(right_tile)
        )
        edge_arrays.append(np.column_stack([block[rows], right_tile[columns]]))
    return spanning_forest_edges(np.concatenate(edge_arrays))
