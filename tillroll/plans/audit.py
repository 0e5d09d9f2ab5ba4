"""Validate uploads without ingesting them, and write the audit results for their senders."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillroll.frames import run_concurrently
from tillroll.operators.roles import Roles
from tillroll.plans.ingest import DEFAULT_INGEST_ROLES
from tillroll.sinks.runs import new_run
from tillroll.sinks.tables import write_table
from tillroll.sources.audits import (
    check_roles,
    build_header_mapping,
    find_record_problems,
    type_drift,
)
from tillroll.sources.fields import infer_types, unpivot_records
from tillroll.sources.layout import FILE_KEY, RowKind, is_kind
from tillroll.sources.uploads import Uploads
from tillroll.storage import stage_as_parquet


@dataclass(frozen=True)
class AuditResult:
    """DataFrames over the tables written by ``audit_uploads``; see ``sources.audits`` for each."""

    headers: DataFrame
    role_checks: DataFrame
    problems: DataFrame
    column_types: DataFrame
    type_drift: DataFrame


def audit_uploads(
    uploads: Uploads,
    output_dir: str,
    roles: Roles = DEFAULT_INGEST_ROLES,
    not_dates: Collection[str] = (),
) -> AuditResult:
    """Parse the uploads once, run all checks and write the results to a new run in ``output_dir``."""
    records_df = stage_as_parquet(uploads.records())
    files_df = records_df.where(is_kind(RowKind.FILE))
    audit_dfs = {
        "headers": build_header_mapping(files_df),
        "role_checks": check_roles(files_df, roles),
        "problems": find_record_problems(records_df, roles),
        "column_types": infer_types(unpivot_records(records_df), FILE_KEY, not_dates),
    }
    with new_run(uploads.spark, output_dir) as run:
        write_tasks = [
            partial(write_table, df, run, name) for name, df in audit_dfs.items()
        ]
        written_dfs = dict(zip(audit_dfs, run_concurrently(uploads.spark, write_tasks)))
        drift_df = write_table(
            type_drift(written_dfs["column_types"]), run, "type_drift"
        )
    return AuditResult(**written_dfs, type_drift=drift_df)
