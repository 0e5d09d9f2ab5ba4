"""Normalize raw headers into unique snake_case column names.

The logic is implemented twice: in Python for the names in a schema, and as a column expression for
processing the headers of many files at once.
"""

import re
import string
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

# A column whose name contains one of these keywords is treated as a date column.
DATE_KEYWORDS = ("date", "time", "created", "updated")


def normalize_name(header: str) -> str:
    """Lowercase a header, collapse non-word characters to ``_`` and trim outer underscores."""
    return re.sub(r"\W+", "_", header.lower()).strip("_")


def normalize_names(headers: Iterable[str]) -> list[str]:
    """Normalize a header row.

    A header that normalizes to an empty string becomes ``column_<position>``. A duplicate name gets
    the first available suffix: ``_2``, ``_3`` and so on.
    """
    names: dict[str, None] = {}
    for position, header in enumerate(headers, start=1):
        name = base_name = normalize_name(header) or f"column_{position}"
        suffixes = count(2)
        while name in names:
            name = f"{base_name}_{next(suffixes)}"
        names[name] = None
    return list(names)


def lower_case(text: Column) -> Column:
    """Lowercase text, using ``lower`` only for non-ASCII capitals: its first call takes seconds per JVM."""
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(
        ascii_lowered.rlike(r"[\p{IsUppercase}\p{IsTitlecase}]"), F.lower(text)
    ).otherwise(ascii_lowered)


def normalize_name_array(headers: Column) -> Column:
    """Apply ``normalize_names`` to a column of string arrays."""

    def to_base_name(header: Column, index: Column) -> Column:
        sanitized = F.regexp_replace(lower_case(header), r"[^\p{L}\p{N}_]+", "_")
        name = F.btrim(sanitized, F.lit("_"))
        return F.when(name != "", name).otherwise(
            F.format_string("column_%s", index + 1)
        )

    def append_unique_name(used_names: Column, name: Column) -> Column:
        suffixes = F.sequence(F.lit(2), F.size(used_names) + 1)
        candidates = F.transform(
            suffixes, lambda suffix: F.format_string("%s_%s", name, suffix)
        )
        first_available = F.get(F.array_except(candidates, used_names), 0)
        unique_name = F.when(
            F.array_contains(used_names, name), first_available
        ).otherwise(name)
        return F.concat(used_names, F.array(unique_name))

    def deduplicate_names(base_names: Column) -> Column:
        # Suffixing takes quadratic time, so skip it in the common case of no duplicates.
        suffixed = F.aggregate(
            base_names, F.array().cast("array<string>"), append_unique_name
        )
        return F.when(F.array_distinct(base_names) == base_names, base_names).otherwise(
            suffixed
        )

    # Bind the base names to a lambda argument so they are evaluated only once.
    return F.get(
        F.transform(F.array(F.transform(headers, to_base_name)), deduplicate_names), 0
    )


def has_date_keyword(name: str) -> bool:
    """Return whether a normalized name contains one of ``DATE_KEYWORDS``."""
    return any(keyword in name for keyword in DATE_KEYWORDS)


def has_date_keyword_expr(name: Column) -> Column:
    """Apply ``has_date_keyword`` to a column of names."""
    return name.rlike("|".join(DATE_KEYWORDS))
