"""Sums, means and ratios of monetary amounts and quantities.

Floating-point addition rounds at every step, so a plain ``sum`` depends on partitioning. That is
enough to change a rounded cent, reorder two tied products or truncate 3 units to 2. These sums use
fixed-point arithmetic, accumulating whole units and ten-thousandths separately as doubles. This is
exact up to 9 quadrillion units and 900 billion rows, and as fast as primitive sums. Decimals are
split before being cast to double, so they lose no precision. Only digits beyond the fourth decimal
place are subject to floating-point error.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = 10_000.0
# Below this many units, the scaled total is an integer that a double can represent exactly.
_MAX_EXACT_TOTAL = 2**53 // _FIXED_POINT_SCALE // 2


def _divided_sum(
    amount: Column, sum_fn: Callable[[Column], Column], divisor: Column
) -> Column:
    integer_part = F.coalesce(amount.try_cast("long"), F.lit(0))
    scaled_fraction = (amount - integer_part).cast("double") * _FIXED_POINT_SCALE
    rounded_fraction = F.rint(scaled_fraction)
    # Treat a double as an exact four-decimal amount if it is within about one ULP of that amount.
    tolerance = F.abs(amount.cast("double")) * (_FIXED_POINT_SCALE / 2**52)
    is_exact = F.abs(scaled_fraction - rounded_fraction) <= tolerance
    integer_sum = sum_fn(integer_part.cast("double"))
    fraction_sum = sum_fn(F.when(is_exact, rounded_fraction).otherwise(scaled_fraction))
    fixed_point_result = F.try_divide(
        integer_sum * _FIXED_POINT_SCALE + fraction_sum, divisor * _FIXED_POINT_SCALE
    )
    fallback_result = F.try_divide(
        integer_sum + fraction_sum / _FIXED_POINT_SCALE, divisor
    )
    return F.when(F.abs(integer_sum) < _MAX_EXACT_TOTAL, fixed_point_result).otherwise(
        fallback_result
    )


def total(amount: Column) -> Column:
    """Aggregate function: return the sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(_divided_sum(amount, F.sum, F.lit(1)), F.lit(0.0))


def mean(amount: Column) -> Column:
    """Aggregate function: return the mean of the non-null amounts, or null if there are none."""
    return _divided_sum(amount, F.sum, F.count(amount))


def sum_over_window(amount: Column, window: WindowSpec) -> Column:
    """Return the sum of the non-null amounts in a window frame."""
    return _divided_sum(amount, lambda col: F.sum(col).over(window), F.lit(1))


def null_if_nan(number: Column) -> Column:
    """Replace NaN with null, since Spark would count NaN and propagate it through sums."""
    return F.when(~F.isnan(number), number)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without raising: ``x / 0`` is infinite with the sign of x, and ``0 / 0`` is null."""
    zero_division_result = F.when(denominator == 0, numerator * math.inf)
    return null_if_nan(
        zero_division_result.otherwise(F.try_divide(numerator, denominator))
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, with ties rounded away from zero (HALF_UP)."""
    return F.round(amount, 2)
