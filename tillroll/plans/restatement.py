"""Apply corrections and voids to a ledger, and compare the reported totals before and after."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.frames import column, columns, run_concurrently, union_all
from tillroll.functions.amounts import null_if_nan, round_to_cents, total
from tillroll.functions.labels import month_label
from tillroll.operators.roles import RoleColumns, Roles
from tillroll.sinks.runs import new_run
from tillroll.sinks.tables import write_table
from tillroll.storage import checkpoint

_CHANGE_COLUMNS = ("change_id", "changed_at", "is_void")
_STATES = ("before", "after")


@dataclass(frozen=True)
class RestatementResult:
    """The tables written by ``restate_ledger``.

    Attributes:
        ledger: One row for each remaining transaction, with all columns of the original.
        unmatched: The deduplicated corrections that match no transaction in the ledger.
        changes: Orders and revenue before and after, for each ``section`` and ``label``: the
            ``summary``, every ``month`` from first to last, each ``product`` and segment value.
    """

    ledger: DataFrame
    unmatched: DataFrame
    changes: DataFrame


def restate_ledger(
    ledger: DataFrame,
    corrections: DataFrame,
    output_dir: str,
    roles: Roles = Roles(),
    key: str = "txn_id",
) -> RestatementResult:
    """Write the result of ``apply_corrections`` and compare it with the original ledger.

    The output is a new run under ``output_dir``, so the input ledger may come from an earlier run.
    Ledger rows with the same ``key`` are assumed to be identical and are deduplicated.
    """
    original_df = ledger.dropDuplicates([key])
    totals_before = _totals(original_df, roles, "before")
    unmatched_df = corrections.dropDuplicates(["change_id"]).join(
        original_df, key, "left_anti"
    )
    with new_run(ledger.sparkSession, output_dir) as run_dir:
        tasks = [
            partial(
                write_table,
                apply_corrections(original_df, corrections, key),
                run_dir,
                "ledger",
            ),
            partial(write_table, unmatched_df, run_dir, "unmatched_corrections"),
            partial(checkpoint, totals_before),
        ]
        restated_df, unmatched_df, totals_before = run_concurrently(
            ledger.sparkSession, tasks
        )
        totals = totals_before.union(checkpoint(_totals(restated_df, roles, "after")))
        return RestatementResult(
            restated_df,
            unmatched_df,
            write_table(_compare_before_after(totals), run_dir, "changes"),
        )


def apply_corrections(
    ledger: DataFrame, corrections: DataFrame, key: str = "txn_id"
) -> DataFrame:
    """Apply each transaction's latest correction, ordered by ``changed_at`` and then ``change_id``.

    If ``is_void`` is true, the transaction is deleted. Otherwise the correction overwrites all
    columns shared by both tables, even with nulls, and NaN in those columns becomes null. Earlier
    corrections are ignored, so the operation is idempotent and independent of input order.
    """
    shared_cols = set(corrections.columns) - {key, *_CHANGE_COLUMNS}
    payload = F.struct(
        "is_void", *columns(name for name in ledger.columns if name in shared_cols)
    )
    latest_df = corrections.groupBy(column(key)).agg(
        F.max_by(payload, F.struct("changed_at", "change_id")).alias("_latest")
    )
    correction = F.col("_latest")

    def restate_column(name: str, data_type: str) -> Column:
        if name not in shared_cols:
            return column(name)
        value = F.when(correction.isNull(), column(name)).otherwise(correction[name])
        return (
            null_if_nan(value) if data_type in ("float", "double") else value
        ).alias(name)

    non_voided_df = ledger.join(latest_df, key, "left").where(
        ~correction["is_void"].eqNullSafe(True)
    )
    return non_voided_df.select(
        *(restate_column(*name_and_type) for name_and_type in ledger.dtypes)
    )


def _totals(transactions: DataFrame, roles: Roles, state: str) -> DataFrame:
    """Total orders and revenue for all sections in one scan, with map-side partial aggregation."""
    role_cols = RoleColumns(transactions, roles)
    section_labels = {
        "summary": F.lit("all"),
        "month": month_label(role_cols.day),
        "product": role_cols.product,
    }
    group_keys = [
        F.struct(F.lit(section).alias("section"), label.cast("string").alias("label"))
        for section, label in (section_labels | role_cols.segments).items()
    ]
    return (
        transactions.select(
            role_cols.revenue.alias("revenue"), F.inline(F.array(*group_keys))
        )
        .where("label IS NOT NULL")
        .groupBy("section", "label", F.lit(state).alias("state"))
        .agg(
            F.count("revenue").alias("orders"), total(F.col("revenue")).alias("revenue")
        )
    )


def _compare_before_after(totals: DataFrame) -> DataFrame:
    def pivot_measure(measure: str, state: str) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("state") == state, F.col(measure))), F.lit(0)
        )

    month = F.col("label").try_cast("date")
    month_range = F.sequence(F.min(month), F.max(month), F.expr("INTERVAL 1 MONTH"))
    month_spine = (
        totals.where("section = 'month'")
        .groupBy("section")
        .agg(F.transform(month_range, month_label).alias("labels"))
        .select("section", F.explode("labels").alias("label"))
    )
    return (
        union_all([totals, month_spine])
        .groupBy("section", "label")
        .agg(
            *(
                pivot_measure("orders", state).alias(f"orders_{state}")
                for state in _STATES
            ),
            *(
                round_to_cents(pivot_measure("revenue", state)).alias(
                    f"revenue_{state}"
                )
                for state in _STATES
            ),
        )
    )
