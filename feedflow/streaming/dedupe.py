"""Cross-batch deduplication backed by tables rather than streaming state.

Streaming state would have to either retain every key indefinitely or drop late rows. A table can
retain all keys without slowing later batches, because each batch reads only the days or offset
ranges it touches.

Jobs must call `remember` after all other writes for a batch. On replay, the batch then either
yields the same unseen rows as before or has already been fully written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.functions.columns import zero_if_null
from feedflow.operators.slices import build_pruning_filter
from feedflow.storage.merge_table import MergeTable, keep_all

OFFSET_KEYS = ("partition_no", "offset_no")

# A block holds 2^6 offsets, one per bit of a bigint. A span of 2^20 is the unit of data skipping.
_BLOCK_BITS, _SPAN_BITS = 6, 20
_BLOCK_KEYS = ["span", "partition_no", "block"]


class SeenKeys:
    """Tracks the deduplication keys seen in earlier batches.

    The key schema is a DDL string whose first column is a date. Key columns must not be null.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._keys = StructType.fromDDL(schema).names
        self._table = MergeTable(spark, path, schema, keep_all, sort_by=self._keys[:1])

    def unseen(self, batch: DataFrame, date_filter: Column | None = None) -> DataFrame:
        """Return one row per key not seen in an earlier batch.

        `date_filter` selects the stored days to check, and is derived from the batch if omitted.
        """
        deduplicated_df = batch.dropDuplicates(self._keys)
        if not self._table.next_load():
            return deduplicated_df
        date_filter = (
            build_pruning_filter(batch, self._keys[0])
            if date_filter is None
            else date_filter
        )
        return deduplicated_df.join(
            self._table.read().filter(date_filter), self._keys, "left_anti"
        )

    def remember(self, new_rows: DataFrame, batch_id: int) -> None:
        """Store the keys of a batch's new rows. This is a no-op for a replayed batch."""
        self._table.load(new_rows.select(*self._keys), batch_id)


class SeenOffsets:
    """Tracks each partition's seen offsets in a bitmap, which stays exact when offsets have gaps."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "span bigint, partition_no bigint, block bigint, bits bigint"
        self._table = MergeTable(
            spark, path, schema, _merge_bitmaps, sort_by=_BLOCK_KEYS
        )

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return one row per partition and offset not seen in an earlier batch."""
        messages = batch.dropDuplicates(list(OFFSET_KEYS))
        if not self._table.next_load():
            return messages
        bitmaps = self._table.read().filter(
            build_pruning_filter(_with_bitmap_position(batch), "span")
        )
        joined_df = _with_bitmap_position(messages).join(
            bitmaps.withColumnRenamed("bits", "known"), _BLOCK_KEYS, "left"
        )
        return joined_df.filter(
            zero_if_null("known").bitwiseAND(F.col("bits")) == 0
        ).select(*batch.columns)

    def remember(self, new_messages: DataFrame, batch_id: int) -> None:
        """Store the offsets of a batch's new messages. This is a no-op for a replayed batch."""
        self._table.load(_merge_bitmaps(_with_bitmap_position(new_messages)), batch_id)


def _with_bitmap_position(messages: DataFrame) -> DataFrame:
    bit_index = F.pmod("offset_no", F.lit(1 << _BLOCK_BITS)).cast("int")
    return messages.withColumns(
        {
            "span": F.shiftright("offset_no", _SPAN_BITS),
            "block": F.shiftright("offset_no", _BLOCK_BITS),
            "bits": F.call_function("shiftleft", F.lit(1).cast("long"), bit_index),
        }
    )


def _merge_bitmaps(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(*_BLOCK_KEYS).agg(F.bit_or("bits").alias("bits"))
