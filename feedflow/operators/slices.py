"""Range splitting, date filtering and partition pruning helpers."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import is_in

_MAX_IN_LIST_VALUES = 2_000


def split_by_range(
    df: DataFrame, range_col: str, num_splits: int, step: int = 1
) -> list[DataFrame]:
    """Split `df` into up to `num_splits` equal-width ranges, with each row in exactly one.

    The boundaries are deterministic for a given input.

    Args:
        range_col: A non-null integer or timestamp column.
        step: Boundaries are aligned to multiples of this value, in seconds for a timestamp.
    """
    value = F.col(range_col)
    bounds = compute_range_bounds(df, range_col, num_splits, step)
    if not bounds:
        return [df]
    inner_ranges = [(value >= low) & (value < high) for low, high in pairwise(bounds)]
    return [
        df.filter(in_range)
        for in_range in (value < bounds[0], *inner_ranges, value >= bounds[-1])
    ]


def compute_range_bounds(
    df: DataFrame, range_col: str, num_splits: int, step: int = 1
) -> list[Column]:
    """Return the inclusive lower bound of each `split_by_range` split except the first."""
    if num_splits <= 1:
        return []
    min_value, max_value = df.select(
        F.min(range_col).cast("long"), F.max(range_col).cast("long")
    ).first()
    if min_value is None:
        return []
    split_points = (
        min_value + (max_value + 1 - min_value) * i // num_splits
        for i in range(1, num_splits)
    )
    bounds = sorted(
        {bound for point in split_points if (bound := point - point % step) > min_value}
    )
    return [F.lit(bound).cast(df.schema[range_col].dataType) for bound in bounds]


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates in a column, one per partition of a date-partitioned dataset."""
    return [day for (day,) in df.select(column).distinct().collect()]


def filter_by_days(
    df: DataFrame, column: str, days: Collection[date] | None
) -> DataFrame:
    """Return the rows for the given days, or all rows if `days` is None."""
    return df if days is None else df.filter(is_in(column, days))


def build_pruning_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate that lets a scan skip the days or hours that are absent from `batch`.

    Falls back to a min/max range if there are too many distinct values for an IN list.
    """
    distinct_df = batch.select(column).distinct().orderBy(column)
    values = [value for (value,) in distinct_df.take(_MAX_IN_LIST_VALUES)]
    if len(values) < _MAX_IN_LIST_VALUES:
        return is_in(column, values)
    return F.col(column).between(values[0], batch.select(F.max(column)).first()[0])
