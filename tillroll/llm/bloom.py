"""Bloom filter that keeps rows with no possible match out of a join's shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage import stage_as_parquet

# Each filter cell is a 64-bit word. Exceeding this capacity raises the false positive rate.
KEYS_PER_CELL = 8
MAX_CELLS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches in a staged ``lookup_df``.

    Probes a bounded-size broadcast Bloom filter on ``join_keys``, so ``df`` is not shuffled. Null
    keys match each other.
    """
    n_cells = min(lookup_df.count() // KEYS_PER_CELL + 1, MAX_CELLS)
    key_hash = F.xxhash64(*join_keys)
    cell_index = F.pmod(key_hash, F.lit(n_cells))
    bitmask = F.lit(0).cast("long")
    for shift in (40, 46, 52, 58):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    bloom_df = stage_as_parquet(
        lookup_df.groupBy(cell_index.alias("cell")).agg(F.bit_or(bitmask).alias("bits"))
    )
    probed_df = df.join(F.broadcast(bloom_df), cell_index == bloom_df["cell"], "left")
    might_match = bloom_df["bits"].bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.where(might_match).select(df["*"]), probed_df.where(
        ~might_match
    ).select(df["*"])
