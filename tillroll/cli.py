"""Command-line interface for running jobs with ``python -m tillroll`` or ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.roles import Roles
from tillroll.plans.audit import audit_uploads
from tillroll.plans.current_files import CurrentFilesTable
from tillroll.plans.folder_load import load_folder
from tillroll.plans.ingest import DEFAULT_INGEST_ROLES, Load, ingest
from tillroll.plans.per_file_reports import chart_each_upload, report_each_upload
from tillroll.plans.report_job import DEFAULT_OUTPUT_DIR, run_report
from tillroll.plans.restatement import restate_ledger
from tillroll.session import get_session
from tillroll.sources.layout import ALL_SHEETS
from tillroll.sources.loader import load_data, open_uploads
from tillroll.sources.uploads import Uploads
from tillroll.storage import require_output_outside_input
from tillroll.streaming.ingest import start_ingest, watch_folder, watch_table

Job = Callable[[SparkSession, argparse.Namespace], dict]

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print a JSON summary of the result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or get_session()
    try:
        require_output_outside_input(spark, args.output, args.input)
        result = args.job(spark, args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    print(json.dumps(result, indent=2, ensure_ascii=False))


def _run_report(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Save one JSON report, and the tables behind its charts."""
    report = run_report(
        spark,
        args.input,
        args.output,
        _roles(args),
        charts=args.charts,
        segment_tables=args.segment_tables,
        sheet=args.sheet,
        exported_text=args.exported_text,
    )
    return {
        "report": report.path,
        "summary": report.as_dict()["summary"],
        "charts": report.charts,
    }


def _run_report_per_upload(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Save a JSON report for each upload."""
    reports = report_each_upload(
        _open_input_uploads(spark, args), args.output, _roles(args)
    )
    return {
        "reports": reports.index.count(),
        "skipped": _count_by(reports.skipped, "status"),
    }


def _run_charts_per_upload(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Save the points of each upload's charts."""
    charts = chart_each_upload(
        _open_input_uploads(spark, args), args.output, _roles(args)
    )
    return {
        "charted": charts.index.count(),
        "skipped": _count_by(charts.skipped, "status"),
    }


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Apply corrections and voids to a ledger, and compare its totals before and after."""
    paths = args.input, args.corrections
    ledger_df, corrections_df = (
        load_data(spark, path, sheet=args.sheet) for path in paths
    )
    restated = restate_ledger(
        ledger_df, corrections_df, args.output, _roles(args).normalized()
    )
    return {
        "transactions": restated.ledger.count(),
        "unmatched": restated.unmatched.count(),
    }


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load uploads into a typed transaction table, a quarantine and a log."""
    load = ingest(_open_input_uploads(spark, args), args.output, _roles(args))
    return {"uploads": _count_by(load.uploads, "status")}


def _run_load_folder(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load uploads into one table with all of their columns."""
    load = load_folder(
        _open_input_uploads(spark, args), args.output, not_dates=args.not_dates
    )
    return {"uploads": _count_by(load.log, "status")}


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Add new uploads to a table that keeps only the latest version of each path."""
    table = CurrentFilesTable(spark, args.output, _roles(args))
    result = {"new_uploads": table.load(_open_input_uploads(spark, args), args.batches)}
    if args.compact:
        result["retired_data_files"] = table.compact().count()
    return result


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Watch a folder and append each new upload exactly once."""
    roles = _roles(args)
    input_path = args.input
    sheet = args.sheet
    interval = args.every
    if args.table:
        uploads = watch_table(spark, input_path, sheet=sheet)
        start_ingest(uploads, args.output, roles, interval).awaitTermination()
    else:
        for count in watch_folder(
            spark, input_path, args.output, roles, sheet=sheet, every=interval
        ):
            log.info("Loaded %d new uploads", count)
    return {"uploads": _count_by(Load(spark, args.output, roles).uploads, "status")}


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> dict:
    """List the headers, missing roles, column types and bad records of uploads."""
    uploads = _open_input_uploads(spark, args)
    audit = audit_uploads(uploads, args.output, _roles(args), args.not_dates)
    return {"problems": _count_by(audit.problems, "problem")}


def _open_input_uploads(spark: SparkSession, args: argparse.Namespace) -> Uploads:
    return open_uploads(spark, args.input, args.sheet)


def _roles(args: argparse.Namespace) -> Roles:
    column_names = args.revenue, args.quantity, args.date, args.product
    return Roles(*column_names, args.segments, args.date_formats)


def _count_by(df: DataFrame, column_name: str) -> dict[str, int]:
    """Return the row count for each value of a low-cardinality column."""
    return dict(sorted(df.groupBy(column_name).count().collect()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Revenue reporting on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", required=True)

    def add_command(
        name: str, job: Job, roles: Roles | None = DEFAULT_INGEST_ROLES
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input", help="a file, folder, glob pattern or Parquet table"
        )
        subparser.add_argument(
            "-o", "--output", default=DEFAULT_OUTPUT_DIR, help="folder to write below"
        )
        subparser.add_argument(
            "--sheet", default=0, help="workbook sheet to read instead of the first"
        )
        subparser.add_argument(
            "--sheet-position", dest="sheet", type=int, help="the same, from 0"
        )
        if roles:
            for role in ("revenue", "quantity", "date", "product"):
                subparser.add_argument(
                    f"--{role}", default=getattr(roles, role), metavar="COLUMN"
                )
            subparser.add_argument(
                "--segments", nargs="*", default=roles.segments, metavar="COLUMN"
            )
            subparser.add_argument(
                "--date-formats",
                nargs="*",
                default=(),
                metavar="PATTERN",
                help="such as d/M/yyyy",
            )
        return subparser

    report_parser = add_command("report", _run_report, Roles())
    report_parser.add_argument(
        "--charts", action=argparse.BooleanOptionalAction, default=True
    )
    report_parser.add_argument(
        "--exported-text",
        action="store_true",
        help="a Parquet table still holds null tokens",
    )
    report_parser.add_argument(
        "--segment-tables",
        nargs="*",
        default=(),
        metavar="COLUMN",
        help="save these as tables",
    )
    add_command("report-each", _run_report_per_upload)
    add_command("chart-each", _run_charts_per_upload)
    add_command("restate", _run_restate).add_argument(
        "corrections", help="the table of corrections"
    )
    add_command("ingest", _run_ingest)
    sync_parser = add_command("sync", _run_sync)
    sync_parser.add_argument(
        "--batches", type=int, default=1, help="commit in this many steps"
    )
    sync_parser.add_argument(
        "--compact", action="store_true", help="then retire superseded rows"
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running"
    )
    stream_parser.add_argument(
        "--table", action="store_true", help="watch a table of CSV uploads"
    )
    folder_parser = add_command("load-folder", _run_load_folder, roles=None)
    folder_parser.add_argument(
        "--all-sheets", dest="sheet", action="store_const", const=ALL_SHEETS
    )
    for subparser in (add_command("audit", _run_audit), folder_parser):
        subparser.add_argument("--not-dates", nargs="*", default=(), metavar="COLUMN")
    return parser
