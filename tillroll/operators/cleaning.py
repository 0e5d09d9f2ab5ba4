"""Clean a DataFrame that is already split into columns. Every step is a projection."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tillroll.frames import column
from tillroll.functions.headers import normalize_names, has_date_keyword
from tillroll.functions.parsing import (
    epoch_to_timestamp,
    null_if_token,
    parse_timestamp,
)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns to unique snake_case names: ``Net Sales ($)`` becomes ``net_sales``."""
    return df.toDF(*normalize_names(df.columns))


def clear_null_tokens(df: DataFrame) -> DataFrame:
    """Replace null tokens such as ``NA`` and ``null`` with nulls in every string column.

    Intended for text exports. In a typed table, ``NA`` may be a real value, such as North America.
    """
    return df.withColumns(
        {name: null_if_token(column(name)) for name in _text_columns(df)}
    )


def coerce_dates(
    df: DataFrame,
    *,
    include: Collection[str] = (),
    exclude: Collection[str] = (),
    epoch_units: Mapping[str, str] | None = None,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Convert string columns whose name contains a date keyword to ``timestamp_ntz``.

    Unparseable values become null. Numeric columns such as ``lifetime_value`` are left unchanged.

    Args:
        include: String columns to convert regardless of their name.
        exclude: False positives to skip, such as ``updated_by``.
        epoch_units: Numeric columns to convert, each with its unit (``s``, ``ms``, ``us``, ``ns``).
        formats: Spark datetime patterns to try before the built-in formats.
    """
    converted = {
        name: parse_timestamp(column(name), formats)
        for name in _text_columns(df)
        if name in include or (has_date_keyword(name) and name not in exclude)
    }
    for name, unit in (epoch_units or {}).items():
        if name not in df.columns:
            raise ValueError(
                f"Epoch column {name!r} is not among: {', '.join(df.columns)}"
            )
        converted[name] = epoch_to_timestamp(column(name), unit)
    return df.withColumns(converted)


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]
