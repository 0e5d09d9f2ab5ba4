"""Format months, periods, currency amounts and percentages for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_DATE_LABEL = "N/A"


def month_label(timestamp: Column) -> Column:
    """Format as ``2025-01``, using casts to avoid the time zone conversion in ``date_format``."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)


def format_period(start_date: Column | str, end_date: Column | str) -> Column:
    """Format two ISO dates as a range, such as ``2025-01-05 to 2025-06-25``."""
    return F.concat_ws(" to ", start_date, end_date)


def format_dollars(amount: Column | str) -> Column:
    """Format an amount as whole dollars: ``$1,234``, or ``$-1,234`` if negative."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def format_percent(percent: Column) -> Column:
    """Format a percentage as ``12.3%``, preserving nulls."""
    return F.when(percent.isNotNull(), F.format_string("%.1f%%", percent))
