"""General column helpers."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each once per row. Later columns may reference earlier ones.

    The optimizer inlines a plain ``withColumn`` expression into every filter and lambda that references it. It never
    inlines generator output, so each value is wrapped in a single-element ``explode``.
    """
    for name, value in columns.items():
        df = df.withColumn(name, F.explode(F.array(value)))
    return df


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body and its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def coalesce_array(array: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(array, F.array())


def null_if_non_positive(column: str) -> Column:
    """Replace zero and negative values with null."""
    return F.when(F.col(column) > 0, F.col(column))


def exact(number: Column) -> Column:
    """Widen a 64-bit integer to decimal so that sums and differences do not overflow."""
    return number.cast("decimal(28,0)")


def to_sortable_hex(number: Column) -> Column:
    """Encode a 64-bit integer as 16 hex digits whose lexicographic order matches numeric order."""
    return F.lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def total(value: ColumnOrName) -> Column:
    """Sum the values in a group, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator * 100`` without rounding, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator) * 100, F.lit(0.0))


def translate(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up the key in a small static mapping to literals or columns. Unmapped keys return null."""
    (candidate, value), *remaining_items = mapping.items()
    case_expr = F.when(key == candidate, value)
    for candidate, value in remaining_items:
        case_expr = case_expr.when(key == candidate, value)
    return case_expr
