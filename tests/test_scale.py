"""Tests for query plan properties that determine whether a job scales on a large cluster."""

import io
import re
import subprocess
import sys
import tempfile
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.builders import force_large_input_mode, uploads, build_workbook, write_files
from tillroll import (
    Roles,
    compute_metrics,
    load_folder,
    uploads_in_folder,
    uploads_in_table,
)
from tillroll.operators.report import build_report_documents
from tillroll.plans.ingest import tag_rows_by_table
from tillroll.queries import ledger
from tillroll.queries.tables import read_table
from tillroll.sources import csv_lines, workbooks, xlsx
from tillroll.sources.layout import SUPPORTED_FORMATS
from tillroll.storage import new_work_folder, get_shared_folder

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def static_plans(set_conf):
    set_conf("spark.sql.adaptive.enabled", False)


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (ledger.total_revenue, {"revenue"}),
        (ledger.reporting_period, {"order_date"}),
        (ledger.top_products, {"product", "revenue"}),
        (ledger.mom_growth, {"order_date", "revenue"}),
        (ledger.multi_segment, {"region", "channel", "store_id", "rep_id", "revenue"}),
        (ledger.segment_analysis, {"region", "revenue"}),
    ],
)
def test_query_scans_once_with_column_pruning(
    spark, sf_dir, explain, static_plans, query, needed
):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", explain(query(spark, sf_dir))
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == needed


def test_top_products_limit_is_applied_before_shuffle(spark, sf_dir, explain):
    assert "TakeOrderedAndProject" in explain(ledger.top_products(spark, sf_dir))
    per_store_plan = explain(ledger.store_top_products(spark, sf_dir))
    assert re.search("WindowGroupLimit .* Partial", per_store_plan)


def test_each_report_section_reads_only_its_own_grouping_set(spark, sf_dir, explain):
    metrics = compute_metrics(read_table(spark, sf_dir, "sales_ledger"), ledger.ROLES)
    plan = explain(build_report_documents(metrics), "formatted")
    assert not re.search("sales_ledger|Join|Cartesian", plan)
    grains = re.findall(r"PartitionFilters: .*_grain#\d+ = (\w+)", plan)
    assert len(set(grains)) == len(grains) == plan.count("PartitionFilters") == 5


def test_wide_csv_parsing_stays_in_jvm_and_under_jit_limit(
    spark, sf_dir, explain, static_plans
):
    wide_roles = Roles(segments=[f"segment_{i}" for i in range(40)])
    tagged_df = tag_rows_by_table(
        uploads_in_table(read_table(spark, sf_dir, "csv_uploads")), wide_roles
    )
    assert not re.search("Python|Arrow|Window", explain(tagged_df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(tagged_df, "codegen"))
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize("formats", [None, SUPPORTED_FORMATS])
def test_reader_skips_tables_without_matching_format(
    spark, sf_dir, explain, static_plans, formats
):
    csv_uploads, xlsx_uploads = (
        uploads_in_table(read_table(spark, sf_dir, name), name, formats)
        for name in ("csv_uploads", "workbook_uploads")
    )
    scans = re.findall(
        r"FileScan parquet \[[^\]]*file_body",
        explain(csv_uploads.union(xlsx_uploads).records()),
    )
    assert len(scans) == 2


@pytest.mark.parametrize("name", ["csv_uploads", "workbook_uploads"])
def test_large_input_shuffles_only_oversized_files(
    spark, sf_dir, explain, static_plans, name
):
    plan = explain(
        force_large_input_mode(
            uploads_in_table(read_table(spark, sf_dir, name))
        ).records()
    )
    unshuffled_plan, shuffled_plan = plan.split("Exchange")
    assert re.search(r"octet_length\(file_body#\d+\) <=", unshuffled_plan)
    assert re.search(r"octet_length\(file_body#\d+\) >", shuffled_plan)


def test_union_with_small_source_keeps_large_source_parallelism(
    spark, sf_dir, explain, static_plans
):
    csv_uploads, xlsx_uploads = (
        uploads_in_table(read_table(spark, sf_dir, name), name)
        for name in ("csv_uploads", "workbook_uploads")
    )
    plan = explain(force_large_input_mode(csv_uploads).union(xlsx_uploads).records())
    _, small_and_unshuffled_plan, oversized_plan = plan.split("Exchange")
    assert re.search(r"octet_length\(file_body#\d+\) <=", small_and_unshuffled_plan)
    assert re.search(r"octet_length\(file_body#\d+\) >", oversized_plan)
    assert (
        f", {4 * spark.sparkContext.defaultParallelism})"
        in oversized_plan.splitlines()[0]
    )


def test_load_folder_decodes_each_workbook_once(spark, tmp_path, monkeypatch):
    open_count = spark.sparkContext.accumulator(0)
    original_content = workbooks._content

    def spy_content(upload):
        open_count.add(1)
        return original_content(upload)

    monkeypatch.setattr(workbooks, "_content", spy_content)
    files = {f"{i}.xlsx": build_workbook({"S": [["revenue"], [i]]}) for i in range(3)}
    load_folder(uploads(spark, files), str(tmp_path))
    assert open_count.value == 3


def test_quote_state_tracking_does_not_shuffle_lines(spark, explain):
    lines_df = spark.range(9).selectExpr(
        "id AS file_id", "id AS block", "string(id) AS line"
    )
    assert not re.search(
        "Exchange|Sort", explain(csv_lines._track_quote_states(lines_df))
    )


def test_unselected_files_in_folder_are_never_opened(spark, tmp_path):
    files = {
        f"{name}.csv": "revenue\n" + "1\n" * len(name)
        for name in ("a", "b", "long", "other")
    }
    source = uploads_in_folder(spark, write_files(tmp_path, files), whole_csv_bytes=12)
    selected = source.only(source.where("file_path RLIKE '/(a|long).csv'").keys())
    (tmp_path / "b.csv").unlink()
    (tmp_path / "other.csv").unlink()
    assert selected.records().where("record_no > 0").count() == 5


@pytest.mark.parametrize("suffix", ["csv", "xlsx"])
def test_single_large_file_is_split_across_partitions(spark, suffix):
    amounts = range(1_000_000, 1_060_000)
    body = {
        "csv": lambda: "revenue\n" + "\n".join(map(str, amounts)),
        "xlsx": lambda: build_workbook(
            {"S": [["revenue"], *([amount] for amount in amounts)]}
        ),
    }[suffix]()
    records_df = uploads(spark, {f"huge.{suffix}": body}).records()
    partition_sizes = [
        size for _, size in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(amounts) + 1
    assert max(partition_sizes) < len(amounts) / 3


def test_executors_decode_workbooks_without_package_installed():
    body = build_workbook({"S": [["revenue"]]})

    def decode_workbook():
        (chunk,) = xlsx.Workbook(io.BytesIO(body)).chunks(0)
        return [row["fields"] for row in xlsx.decode_rows(chunk)]

    worker_script = "import pickle, sys; sys.modules['tillroll'] = None; print(pickle.load(sys.stdin.buffer)())"
    output = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=cloudpickle.dumps(decode_workbook)
    )
    assert output.strip() == b"[['revenue']]"


def test_work_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_work_folder(spark, "test")


@pytest.mark.parametrize("configured", [None, "hdfs:///shared"])
def test_local_session_uses_temp_dir_only_without_checkpoint_dir(configured):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured}
    )
    assert get_shared_folder(session).startswith(configured or tempfile.gettempdir())


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
