"""Small general-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(column: Column) -> Column:
    """Evaluate `column` once per row, regardless of how often it is referenced downstream.

    Predicate pushdown inlines projected expressions into filters, which would run a parser twice.
    Spark does not inline generator output, so the explode acts as an optimization barrier.
    """
    return F.explode(F.array(column))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether `text` is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def coalesce_zero(column: ColumnOrName) -> Column:
    return F.coalesce(as_column(column), F.lit(0))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for 64-bit values."""
    dividend = as_column(dividend)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
