"""Mergeable approximate distinct counts in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.functions.columns import ColumnOrName, as_column

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def hll_sketch(value: ColumnOrName) -> Column:
    """Aggregate a group's non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    value = as_column(value)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )
