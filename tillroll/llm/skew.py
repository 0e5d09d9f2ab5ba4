"""Skew-resistant joins for when one source, fingerprint or passage dominates the corpus."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.frames import is_broadcastable
from tillroll.llm.corpus import lookup_by_index

# Hashing keys into a fixed number of buckets bounds the counts that are shuffled and collected.
_N_HASH_BUCKETS = 1 << 15


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    row_weight: int = 1,
) -> DataFrame:
    """Join a skewed ``df`` to a staged ``lookup_df`` that has few rows per join key.

    The join is null-safe, and ``how`` is ``inner`` or one of the left joins. The lookup table is
    broadcast if its row count allows it, counting each row as ``row_weight`` narrow rows.
    Otherwise this falls back to ``join_salted``.
    """
    if not is_broadcastable(row_weight * lookup_df.count()):
        return join_salted(df, lookup_df, keys, salt_cols, how)
    joined_df = df.join(
        F.broadcast(lookup_df), _null_safe_join_conditions(df, lookup_df, keys), how
    )
    return joined_df.drop(*(lookup_df[key] for key in keys))


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like ``join_skewed`` without broadcasting, for a lookup that grows with the corpus.

    Rows of ``df`` in hot buckets are salted with a hash of ``salt_cols``, and the lookup rows for
    those buckets are replicated once per salt. Replication grows the lookup table by at most about
    half. Salts are deterministic, so a retried task partitions its rows the same way.
    """
    salt_counts = _salt_counts_per_bucket(df, keys)
    salts = F.sequence(
        F.lit(0), lookup_by_index(salt_counts, _hash_bucket(lookup_df, keys)) - 1
    )
    replicated_df = lookup_df.withColumn("salt", F.explode(salts))
    salt_hash = F.xxhash64(*(df[name] for name in salt_cols))
    salt_condition = (
        F.pmod(salt_hash, lookup_by_index(salt_counts, _hash_bucket(df, keys)))
        == replicated_df["salt"]
    )
    joined_df = df.join(
        replicated_df,
        [*_null_safe_join_conditions(df, lookup_df, keys), salt_condition],
        how,
    )
    return joined_df.drop(replicated_df["salt"]).drop(*(lookup_df[key] for key in keys))


def _null_safe_join_conditions(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> list[Column]:
    return [left_df[key].eqNullSafe(right_df[key]) for key in keys]


def _hash_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*(df[key] for key in keys)), F.lit(_N_HASH_BUCKETS)).cast(
        "int"
    )


def _salt_counts_per_bucket(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the salts each bucket needs to keep rows per salt within twice the mean bucket size."""
    bucket_sizes = dict(df.groupBy(_hash_bucket(df, keys)).count().collect())
    max_rows_per_salt = max(
        1, math.ceil(2 * sum(bucket_sizes.values()) / _N_HASH_BUCKETS)
    )
    return [
        math.ceil(bucket_sizes.get(bucket, 1) / max_rows_per_salt)
        for bucket in range(_N_HASH_BUCKETS)
    ]
