"""Build nested report documents from metrics, and flatten them back into rows.

Each report is a single document, regardless of size. A high-cardinality segment, such as customer,
can instead be saved as a separate table that the document references by path.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, StructField

from tillroll.frames import columns, quote_identifier, sql_string_literal, union_all
from tillroll.operators.metrics import (
    MONTHLY_TREND,
    TOP_PRODUCTS,
    Metrics,
    segment_section_name,
)
from tillroll.operators.ranking import POSITION_COL
from tillroll.operators.roles import Roles

SUMMARY = "summary"
RANK_COL = "revenue_rank"

# Maps each measure of a flattened report to its data type and source field names in the sections.
_RECORD_MEASURES = {
    "total_revenue": ("double", ["total_revenue"]),
    "num_orders": ("long", ["num_orders", "num_transactions"]),
    "avg_revenue": ("double", ["avg_revenue", "avg_order_value"]),
    "revenue_std": ("double", ["revenue_std"]),
    "revenue_share_pct": ("double", ["revenue_share_pct"]),
    "total_units": ("long", ["total_units"]),
    "median_order_value": ("double", ["median_order_value"]),
}


def build_report_documents(
    metrics: Metrics,
    chart_paths: Sequence[str] = (),
    table_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one row per report with a ``summary``, a sorted array per section and the chart paths.

    Empty sections become empty arrays, and sections in ``table_paths`` are replaced by their path.
    Months are ISO date strings, and NaN and infinity become null as JSON cannot represent them.
    """
    by, table_paths = metrics.by, table_paths or {}
    section_dfs = {
        SUMMARY: metrics.summary.withColumn(POSITION_COL, F.lit(1)),
        **metrics.sections,
    }
    records_df = union_all(
        df.selectExpr(
            *columns(by),
            f"struct({POSITION_COL}, {_record_struct_sql(df, by)} AS record) AS {quote_identifier(name)}",
        )
        for name, df in section_dfs.items()
        if name not in table_paths
    )
    section_exprs = {
        name: f"sort_array(collect_list({quote_identifier(name)})).record"
        for name in section_dfs
    }
    section_exprs[SUMMARY] = f"get({section_exprs[SUMMARY]}, 0)"
    section_exprs.update(
        {name: sql_string_literal(path) for name, path in table_paths.items()}
    )
    return records_df.groupBy(*columns(by)).agg(
        *(
            F.expr(f"{expr} AS {quote_identifier(name)}")
            for name, expr in section_exprs.items()
        ),
        F.lit(list(chart_paths)).cast("array<string>").alias("charts"),
    )


def _record_struct_sql(df: DataFrame, exclude_cols: Sequence[str]) -> str:
    def to_json_safe_expr(field: StructField) -> str:
        name = quote_identifier(field.name)
        if isinstance(field.dataType, DoubleType):
            return f"if(abs({name}) < double('Infinity'), {name}, NULL) AS {name}"
        return (
            f"string({name}) AS {name}"
            if isinstance(field.dataType, DateType)
            else name
        )

    fields = [
        field for field in df.schema if field.name not in (*exclude_cols, POSITION_COL)
    ]
    return f"struct({', '.join(map(to_json_safe_expr, fields))})"


def flatten_report_documents(
    documents_df: DataFrame, roles: Roles, by: Sequence[str] = ()
) -> DataFrame:
    """Flatten documents to one row per record, with its section, position, label and measures.

    Measures that are absent from a section are null.
    """
    label_fields = {
        SUMMARY: "period",
        TOP_PRODUCTS: roles.product,
        MONTHLY_TREND: roles.date,
    }
    label_fields.update({segment_section_name(name): name for name in roles.segments})
    documents_df = documents_df.withColumn(
        SUMMARY, F.expr(f"array_compact(array({SUMMARY}))")
    )
    section_exprs = [
        _flatten_section(field, label_fields[field.name], "1L")
        for field in documents_df.schema
        if field.name in label_fields and isinstance(field.dataType, ArrayType)
    ]
    records_expr = f"inline(flatten(array_compact(array({', '.join(section_exprs)}))))"
    return documents_df.selectExpr(*columns(by), records_expr)


def flatten_segment_table(df: DataFrame, segment: str) -> DataFrame:
    """Convert a segment table saved with ``RANK_COL`` to ``flatten_report_documents`` rows."""
    section = segment_section_name(segment)
    nested_df = df.selectExpr(
        RANK_COL,
        f"array({_record_struct_sql(df, [RANK_COL])}) AS {quote_identifier(section)}",
    )
    return nested_df.selectExpr(
        f"inline({_flatten_section(nested_df.schema[section], segment, RANK_COL)})"
    )


def _flatten_section(
    section: StructField, label_field: str, first_position: str
) -> str:
    available_fields = set(section.dataType.elementType.names) - {label_field}
    measure_exprs = []
    for name, (data_type, sources) in _RECORD_MEASURES.items():
        value = next(
            (f"record.{source}" for source in sources if source in available_fields),
            "NULL",
        )
        measure_exprs.append(f"CAST({value} AS {data_type}) AS {name}")
    return f"""transform({quote_identifier(section.name)}, (record, index) -> struct(
        {sql_string_literal(section.name)} AS section, {first_position} + index AS position,
        string(record.{quote_identifier(label_field)}) AS label, {", ".join(measure_exprs)}))"""
