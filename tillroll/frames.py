"""DataFrame utilities shared by the operators, readers and jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Maximum number of narrow rows (keys and numbers) to broadcast: a few tens of megabytes.
BROADCAST_ROWS = 500_000
MAX_CONCURRENT_ACTIONS = 8


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a column reference by its exact name."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[str]:
    """Return the quoted identifier for each column name."""
    return [quote_identifier(name) for name in names]


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on one or more join keys using null-safe equality."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(
            f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(aliases), condition).drop(
        *aliases.values()
    )


def is_broadcastable(rows: int | None) -> bool:
    """Return whether the row count is known and within the broadcast threshold for narrow rows."""
    return rows is not None and rows <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, rows: int | None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame known to be small; otherwise the join shuffles."""
    return F.broadcast(df) if is_broadcastable(rows) else df


def with_pushdown_barrier(value: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression.

    The optimizer inlines an aliased expression into every filter that references the alias. It
    cannot inline through a generator, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(value))


def alias_with_split_codegen(values: Mapping[str, Column]) -> list[Column]:
    """Alias many large expressions and make Spark split their generated code into small methods.

    Whole-stage codegen would emit a single method, and the JVM does not JIT-compile methods over
    8,000 bytes. One higher-order function is enough to disable it for the whole projection.
    """
    always_true = F.expr("exists(array(true), flag -> flag)")
    return [
        (value if index else F.when(always_true, value)).alias(name)
        for index, (name, value) in enumerate(values.items())
    ]


def enable_exchange_reuse(agg_df: DataFrame) -> DataFrame:
    """Let multiple branches of a query reuse an aggregate without rescanning its input.

    Spark only reuses an exchange between identical subplans, and per-branch column pruning makes
    them differ. Passing the rows through a generator blocks column pruning at that point.
    """
    return agg_df.select(F.inline(F.array(F.struct("*"))))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
