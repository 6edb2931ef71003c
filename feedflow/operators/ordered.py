"""Skew-resistant running aggregates over ordered groups.

A window sorts each group in a single task, which becomes a straggler when one feed or id holds a
third of the rows. `BlockPartitioner` instead range-partitions large groups into consecutive blocks.
Each block is its own window partition, and one summary row per block carries the aggregates across
block boundaries, so results are identical to those of a plain window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedflow.functions.columns import ColumnOrName, as_column, zero_if_null
from feedflow.operators.skew import key_hash_in, sample_by_hash
from feedflow.session import get_shuffle_partitions

_BOUNDARIES_PER_TASK = 16
_MIN_BOUNDARIES = 255
_MAX_BOUNDARIES = 16_383


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row.

    Attributes:
        scan: Computes the running aggregate of a column over an ordered window.
        total: Aggregates a column over a whole block, given the rows' sort key.
        combine: Merges the result from a row's own block with the result from the other blocks.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    total: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum the preceding rows, or return 0 if there are none."""
    return RunningAggregate(
        as_column(value),
        scan=lambda col, window: zero_if_null(F.sum(col).over(_preceding_rows(window))),
        total=lambda col, _: F.sum(col),
        combine=_add_partial_sums,
    )


def count_after() -> RunningAggregate:
    """Count the following rows."""

    def scan(col: Column, window: WindowSpec) -> Column:
        # Use total minus running sum: a shrinking frame (to unbounded following) is quadratic.
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(col).over(full_frame) - F.sum(col).over(running_frame)

    return RunningAggregate(
        F.lit(1), scan, total=lambda col, _: F.sum(col), combine=_add_partial_sums
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over the preceding rows."""
    return RunningAggregate(
        as_column(value),
        scan=lambda col, window: F.max(col).over(_preceding_rows(window)),
        total=lambda col, _: F.max(col),
        combine=F.greatest,
    )


def last_before(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value among the preceding rows."""
    return RunningAggregate(
        as_column(value),
        scan=lambda col, window: F.last(col, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        total=lambda col, sort_key: F.max_by(col, F.when(col.isNotNull(), sort_key)),
        combine=F.coalesce,
    )


def next_row_value(value: ColumnOrName) -> RunningAggregate:
    """Return the next row's value, or null for the last row. `value` must never be null."""
    return RunningAggregate(
        as_column(value),
        scan=lambda col, window: F.lead(col).over(window),
        total=F.min_by,
        combine=F.coalesce,
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_partial_sums(near: Column, far: Column) -> Column:
    return near + zero_if_null(far)


@dataclass(frozen=True)
class BlockPartitioner:
    """Range-partitions ordered groups into blocks. The sort key must be unique within each group.

    Attributes:
        block: A row's block id, non-decreasing in the sort order of its group.
        is_cut: Whether a row's group may span several blocks; None if no group is split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    is_cut: Column | None

    @classmethod
    def by_sample(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> BlockPartitioner:
        """Sample block boundaries, so that each group gets blocks in proportion to its size.

        `df` only needs a distribution similar to the data scanned later. There are at most 16,383
        boundaries, and therefore at most twice as many summary rows, regardless of data size.
        """
        columns = [*keys, *order]
        keys_df = df.select(*columns)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        sample_size = min(
            max(_BOUNDARIES_PER_TASK * num_partitions, _MIN_BOUNDARIES), _MAX_BOUNDARIES
        )
        candidates = sample_by_hash(keys_df, varying=order[-1]).distinct()
        sample_df = candidates.orderBy(F.xxhash64(*columns)).limit(sample_size)
        sample = sample_df.select(
            F.xxhash64(*keys), F.to_json(F.struct(*columns))
        ).collect()

        key_counts = Counter(key_hash for key_hash, _ in sample)
        hot_key_hashes = {
            key_hash for key_hash, count in key_counts.items() if count > 1
        }
        if not hot_key_hashes:
            return cls(keys, order, F.lit(0), is_cut=None)

        json_boundaries = [
            row_json for key_hash, row_json in sample if key_hash in hot_key_hashes
        ]
        boundaries = F.sort_array(
            F.from_json(
                F.lit(f"[{','.join(json_boundaries)}]"), ArrayType(keys_df.schema)
            )
        )
        is_split = key_hash_in(keys, hot_key_hashes)
        block = F.when(
            is_split,
            _search_sorted(F.struct(*columns), boundaries, len(json_boundaries)),
        ).otherwise(0)
        return cls(keys, order, block, is_split)

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each named running aggregate.

        The result keeps the `_block` column, so scanning it again avoids a second shuffle.
        """
        with_blocks = (
            df if "_block" in df.columns else df.withColumn("_block", self.block)
        )
        with_blocks = with_blocks.withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
        scanned = _scan_within_groups(
            with_blocks, [*self.keys, "_block"], self.order, aggregates
        )
        if self.is_cut is None:
            return scanned
        return self._carry_over(scanned, with_blocks.filter(self.is_cut), aggregates)

    def _carry_over(
        self,
        scanned: DataFrame,
        split_rows: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        """Merge each block's partial results with those from the other blocks in its group."""
        block_keys = [*self.keys, "_block"]
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        block_totals = split_rows.groupBy(*block_keys).agg(
            *(
                agg.total(F.col(name), sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry = _scan_within_groups(block_totals, self.keys, ["_block"], aggregates)
        carry = carry.toDF(*(f"_beyond_{name}" for name in carry.columns))
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_beyond_{name}")) for name in block_keys
        ]
        joined = scanned.join(F.broadcast(carry), join_condition, "left")
        combined = {
            name: agg.combine(F.col(name), F.col(f"_beyond_{name}"))
            for name, agg in aggregates.items()
        }
        return joined.withColumns(combined).drop(*carry.columns)


def _scan_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Replace each column named in `aggregates` with its running aggregate, partitioned by `keys`."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: agg.scan(F.col(name), window) for name, agg in aggregates.items()}
    )


def _search_sorted(value: Column, boundaries: Column, size: int) -> Column:
    """Count the sorted boundaries that are less than or equal to `value`, using binary search."""
    strides = F.lit([1 << power for power in reversed(range(size.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
