"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given either a column or its name, as Spark's built-in functions accept."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: ColumnOrName) -> Column:
    """Wrap an expression so it is evaluated once per row, even if later steps filter on it.

    Predicate pushdown inlines a projected expression into the filter, which would reparse every
    line for each condition. Filters on a generator's output are not pushed below it. Like any
    generator, the result must be a top-level column in `select` or `withColumn`.
    """
    return F.explode(F.array(value))


def is_in(column: str, values: Iterable[int | date]) -> Column:
    """Check whether a column's value is one of the given integers or dates.

    `isin` would make one JVM call per value and shift dates around the Julian-Gregorian cutover.
    """
    literals = [
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in values
    ]
    return (
        F.expr(f"`{column}` IN ({', '.join(literals)})") if literals else F.lit(False)
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0, e.g. for a count with no matching rows."""
    return F.coalesce(value, F.lit(0))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
