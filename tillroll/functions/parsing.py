"""Parse null tokens, numbers and timezone-naive timestamps from strings.

Each value is parsed independently, so results do not depend on row order or partitioning. Malformed
input returns null and never raises, whether or not ANSI mode is enabled.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strings that pandas treats as missing values by default.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Java regular expressions. They end in \z because $ also matches before a final line break.
BOOLEAN_PATTERN = r"(?i)^(?:true|false)\z"
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_UTC_OFFSET = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_OPTIONAL_TIME = r"( \d\d?:\d\d(?::\d\d)?)?"
_PLAIN_ISO_PATTERN = rf"^ *{_ISO_DATE}(?:{_ISO_TIME})? *\z"

# (pattern, replacement) pairs that rewrite the other supported date formats to plain ISO.
_DATE_REWRITE_RULES = (
    (rf"^ *(\d\d?)/(\d\d?)/({_YEAR}){_OPTIONAL_TIME} *\z", "$3-$1-$2$4"),
    (rf"^ *({_ISO_DATE}{_ISO_TIME}){_UTC_OFFSET} *\z", "$1"),
    (rf"^ *(\d\d?)/(\d\d?)/(\d\d){_OPTIONAL_TIME} *\z", "20$3-$1-$2$4"),
)

EPOCH_UNITS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}
_MICROS_PER_SECOND = EPOCH_UNITS_PER_SECOND["us"]
# Unix epoch seconds at the start of years 1 and 10000.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def null_if_token(text: Column) -> Column:
    """Replace exact matches of ``NULL_TOKENS`` with null, leaving other values unchanged."""
    tokens = F.expr(f"array{NULL_TOKENS!r}")
    return F.when(~F.array_contains(tokens, text), text)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Values like ``$1,204.50`` return null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return F.when(text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean"))


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO or month-first date string, with an optional time, as ``timestamp_ntz``.

    UTC offsets are dropped rather than applied, so a sale stays in the store's local month.
    Two-digit years are read as 20yy. ``formats`` are Spark datetime patterns to try first, such
    as ``d/M/yyyy`` for sources with day-first dates.
    """
    iso_text = F.when(text.rlike(_PLAIN_ISO_PATTERN), text)
    for regex, replacement in _DATE_REWRITE_RULES:
        iso_text = iso_text.when(
            text.rlike(regex), F.regexp_replace(text, regex, replacement)
        )
    custom_parsed = [
        _parse_with_pattern(F.trim(text), F.lit(pattern)) for pattern in formats
    ]
    return F.coalesce(*custom_parsed, iso_text.try_cast("timestamp_ntz"))


def _parse_with_pattern(text: Column, pattern: Column) -> Column:
    # try_to_timestamp applies the session time zone, so use it only to validate the input.
    return F.when(
        F.try_to_timestamp(text, pattern).isNotNull(), F.to_timestamp_ntz(text, pattern)
    )


def epoch_to_timestamp(epoch_value: Column, unit: str) -> Column:
    """Convert a Unix epoch value in ``s``, ``ms``, ``us`` or ``ns`` to ``timestamp_ntz``.

    Values outside the years 1 to 9999 return null.
    """
    if unit not in EPOCH_UNITS_PER_SECOND:
        raise ValueError(
            f"Unknown epoch unit {unit!r}; use one of {list(EPOCH_UNITS_PER_SECOND)}"
        )
    micros_per_unit = F.lit(_MICROS_PER_SECOND / EPOCH_UNITS_PER_SECOND[unit]).cast(
        "decimal(10,3)"
    )
    micros = F.floor(epoch_value.try_cast("decimal(25,6)") * micros_per_unit).try_cast(
        "bigint"
    )
    in_range = micros.between(
        _FIRST_SECOND * _MICROS_PER_SECOND, _END_SECOND * _MICROS_PER_SECOND - 1
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.when(in_range, F.timestamp_add("MICROSECOND", micros, epoch))
