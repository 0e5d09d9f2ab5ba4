"""Say which columns of a transaction table hold revenue, quantity, date, product and segments."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillroll.frames import column
from tillroll.functions.amounts import null_if_nan, total
from tillroll.functions.headers import normalize_name
from tillroll.functions.parsing import parse_number

MISSING_COLUMNS_MESSAGE = "Missing required columns: %s. Available columns: %s"

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_FLOATING_TYPES = (FloatType, DoubleType)


@dataclass(frozen=True)
class Roles:
    """The column name for each role. Only ``revenue`` is required to exist in the data.

    ``date_formats`` are Spark datetime patterns, such as ``d/M/yyyy``, that jobs try before the
    built-in ISO and month-first formats when parsing the date column.
    """

    revenue: str = "revenue"
    quantity: str = "quantity"
    date: str = "date"
    product: str = "product"
    segments: Sequence[str] = ()
    date_formats: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in ("segments", "date_formats"):
            values = getattr(self, name)
            if isinstance(values, str):
                raise TypeError(f"{name} takes a list, not a single string")
            object.__setattr__(self, name, tuple(dict.fromkeys(values)))

    @property
    def core(self) -> tuple[str, str, str, str]:
        """The names of the revenue, quantity, date and product columns."""
        return self.revenue, self.quantity, self.date, self.product

    def normalized(self) -> "Roles":
        """Return a copy with names normalized like headers: ``Net Sales`` becomes ``net_sales``."""
        segments = [normalize_name(name) for name in self.segments]
        return Roles(*map(normalize_name, self.core), segments, self.date_formats)


class RoleColumns:
    """Resolve each role to a column expression for a given DataFrame.

    A missing optional role resolves to a null column. Aggregates ignore nulls, so operators return
    zero units, no products or an empty trend without special handling.
    """

    def __init__(self, df: DataFrame, roles: Roles):
        self._roles = roles
        self._types = {field.name: field.dataType for field in df.schema}
        if roles.revenue not in self._types:
            raise ValueError(
                MISSING_COLUMNS_MESSAGE % (roles.revenue, ", ".join(df.columns))
            )

    @property
    def revenue(self) -> Column:
        return self._measure(self._roles.revenue)

    @property
    def quantity(self) -> Column:
        return self._measure(self._roles.quantity)

    @property
    def moment(self) -> Column:
        """The sale timestamp. A string column yields null until converted by ``coerce_dates``."""
        if isinstance(self._types.get(self._roles.date), _TIME_TYPES):
            return column(self._roles.date)
        return F.lit(None).cast("timestamp_ntz")

    @property
    def day(self) -> Column:
        return self.moment.cast("date")

    @property
    def product(self) -> Column:
        if self._roles.product not in self._types:
            return F.lit(None).cast("string")
        return self.segment(self._roles.product)

    @property
    def segments(self) -> dict[str, Column]:
        """The requested segments that exist in the schema, in the order requested."""
        return {
            name: self.segment(name)
            for name in self._roles.segments
            if name in self._types
        }

    def segment(self, name: str) -> Column:
        """Return a column for use as a grouping key, with NaN replaced by null."""
        if name not in self._types:
            raise ValueError(
                f"Segment column {name!r} is not among: {', '.join(self._types)}"
            )
        is_floating = isinstance(self._types[name], _FLOATING_TYPES)
        return null_if_nan(column(name)) if is_floating else column(name)

    def _measure(self, name: str) -> Column:
        if name not in self._types:
            return F.lit(None).cast("double")
        if isinstance(self._types[name], StringType):
            return parse_number(column(name))
        if isinstance(self._types[name], DecimalType):
            return column(name)
        return null_if_nan(column(name).cast("double"))


def bind_roles(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Validate that the revenue column exists and select the role columns, typed for the metrics.

    Non-decimal measures are cast to double, with NaN replaced by null. No rows are dropped and no
    Spark job is triggered.
    """
    role_cols = RoleColumns(df, roles)
    exprs = {
        roles.date: role_cols.moment,
        roles.product: role_cols.product,
        **role_cols.segments,
    }
    exprs.update({roles.quantity: role_cols.quantity, roles.revenue: role_cols.revenue})
    return df.select(*(expr.alias(name) for name, expr in exprs.items()))


def count_exclusions(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """For each role column, count the rows used and excluded as null, and sum excluded revenue.

    This explains why product, month or segment totals add up to less than the overall total.
    """
    transactions_df = bind_roles(df, roles)
    revenue = column(roles.revenue)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("used_rows"),
            F.count_if(column(name).isNull()).alias("excluded_rows"),
            total(F.when(column(name).isNull(), revenue)).alias("excluded_revenue"),
        )
        for name in transactions_df.columns
    ]
    return transactions_df.agg(F.array(*column_stats).alias("counts")).select(
        F.inline("counts")
    )
