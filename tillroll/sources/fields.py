"""Select typed values from a records DataFrame by column name, and infer column types."""

from collections.abc import Collection, Mapping, Sequence
from enum import IntFlag, StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.frames import alias_with_split_codegen, sql_string_literal
from tillroll.functions import parsing
from tillroll.functions.headers import has_date_keyword_expr
from tillroll.sources.layout import FILE_KEY, column_names, is_quarantined


class ColumnType(StrEnum):
    """The types that a text column can be parsed as."""

    EMPTY = "empty"
    BOOLEAN = "boolean"
    BIGINT = "bigint"
    DOUBLE = "double"
    TIMESTAMP = "timestamp"
    STRING = "string"


class _ValueKind(IntFlag):
    """The narrowest type of a single value. Flags are aggregated per column with bitwise OR."""

    BOOLEAN = 1
    INTEGER = 2
    NUMBER = 4
    TEXT = 8
    DATE_CELL = 16


_PARSERS = {
    ColumnType.EMPTY: parsing.null_if_token,
    ColumnType.BOOLEAN: parsing.parse_boolean,
    ColumnType.BIGINT: parsing.parse_integer,
    ColumnType.DOUBLE: parsing.parse_number,
    ColumnType.TIMESTAMP: parsing.parse_timestamp,
    ColumnType.STRING: parsing.null_if_token,
}


def parse_as(text: Column, column_type: str) -> Column:
    """Parse text as a ``ColumnType``. Null tokens and invalid values become null."""
    return _PARSERS[ColumnType(column_type)](text)


def select_typed_fields(
    records: DataFrame,
    types: Mapping[str, str],
    passthrough_cols: Sequence[Column | str] = (),
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Select ``passthrough_cols``, followed by each column in ``types`` parsed as its type.

    A value is null if the column is missing from the file or the record.
    """
    # Parsers reference their input several times, so extract it in a separate projection.
    raw_cols, typed_cols = {}, {}
    for i, (name, column_type) in enumerate(types.items()):
        text_col = f"_text_{i}"
        time_col = f"_time_{i}"
        index = field_index(name)
        raw_cols[text_col] = F.get("fields", index)
        if column_type == ColumnType.TIMESTAMP:
            raw_cols[time_col] = F.get("times", index)
            typed_cols[name] = F.coalesce(
                time_col, parsing.parse_timestamp(F.col(text_col), date_formats)
            )
        else:
            typed_cols[name] = parse_as(F.col(text_col), column_type)
    extracted = records.select("*", *alias_with_split_codegen(raw_cols))
    return extracted.select(*passthrough_cols, *alias_with_split_codegen(typed_cols))


def parse_fields_as(column_type: str) -> Column:
    """Parse all of a record's ``fields`` as ``column_type``, as ``select_typed_fields`` would."""

    def parse_field(text: Column, index: Column) -> Column:
        if column_type == ColumnType.TIMESTAMP:
            return F.coalesce(F.get("times", index), parsing.parse_timestamp(text))
        return parse_as(text, column_type)

    return F.transform("fields", parse_field)


def field_index(name: str) -> Column:
    """Return a column's index in a record's ``fields``, or -1 if the file has no such column."""
    return F.expr(f"find_in_set({sql_string_literal(name)}, columns) - 1")


def unpivot_records(records: DataFrame) -> DataFrame:
    """Unpivot non-quarantined records to one row per cell, as input for ``infer_types``.

    File-level rows are kept too, so that a file without data still reports its columns.
    """
    names = F.posexplode(column_names()).alias("index", "name")
    cells = records.where(~is_quarantined()).select("*", names)
    return cells.selectExpr(
        *FILE_KEY,
        "name AS column_name",
        "index + 1 AS position",
        "record_no > 0 AS is_data",
        "get(fields, index) AS text",
        "get(times, index) IS NOT NULL AS is_date_cell",
    )


def unpivot_table(text_table: DataFrame) -> DataFrame:
    """Unpivot a table of text columns to one row per cell, as input for ``infer_types``."""
    cells = text_table.select(F.posexplode(F.array("*")).alias("index", "text"))
    return cells.select(
        F.get(F.lit(text_table.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("position"),
        F.lit(True).alias("is_data"),
        "text",
        F.lit(False).alias("is_date_cell"),
    )


def infer_types(
    cells: DataFrame, by: Sequence[str] = (), not_dates: Collection[str] = ()
) -> DataFrame:
    """Return the first ``ColumnType`` that fits all values of each column, with value counts.

    Every value is inspected and reduced to a bit flag before the shuffle. A column that is neither
    boolean nor numeric is a timestamp if its name contains a date keyword and is not in
    ``not_dates``, or if it holds only date-formatted workbook cells.
    """
    is_data, text = F.col("is_data"), F.col("text")
    value_kind = (
        F.when(~is_data | parsing.null_if_token(text).isNull(), None)
        .when(F.col("is_date_cell"), _ValueKind.DATE_CELL)
        .when(parsing.parse_integer(text).isNotNull(), _ValueKind.INTEGER)
        .when(text.rlike(parsing.NUMBER_PATTERN), _ValueKind.NUMBER)
        .when(text.rlike(parsing.BOOLEAN_PATTERN), _ValueKind.BOOLEAN)
        .otherwise(_ValueKind.TEXT)
    )
    kind_mask = F.bit_or("form")
    name = F.col("column_name")
    is_date_like = has_date_keyword_expr(name) & ~name.isin(list(not_dates))
    inferred_type = (
        F.when(kind_mask.isNull(), ColumnType.EMPTY)
        .when(kind_mask == _ValueKind.BOOLEAN, ColumnType.BOOLEAN)
        .when(kind_mask == _ValueKind.INTEGER, ColumnType.BIGINT)
        .when(
            kind_mask.isin(_ValueKind.NUMBER, _ValueKind.NUMBER | _ValueKind.INTEGER),
            ColumnType.DOUBLE,
        )
        .when(is_date_like | (kind_mask == _ValueKind.DATE_CELL), ColumnType.TIMESTAMP)
        .otherwise(ColumnType.STRING)
    )
    return (
        cells.withColumn("form", value_kind)
        .groupBy(*by, name)
        .agg(
            F.min("position").alias("position"),
            inferred_type.alias("inferred_type"),
            F.count("form").alias("value_count"),
            (F.count_if(is_data) - F.count("form")).alias("null_count"),
        )
    )
