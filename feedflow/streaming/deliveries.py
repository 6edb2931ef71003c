"""Matches successful sends with arriving records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedflow.config import CLEANSE_INTERVAL
from feedflow.functions.columns import floor_div
from feedflow.functions.times import SECONDS_PER_HOUR
from feedflow.operators.skew import skew_aware_join
from feedflow.operators.slices import build_pruning_filter
from feedflow.session import cached, default_settings
from feedflow.sources.publish_log import succeeded, filter_valid_time
from feedflow.storage.merge_table import MergeTable
from feedflow.streaming.job import StreamJob

_SLOT_KEYS = ["feed_id", "id", "slot", "hour"]
_SLOT_SCHEMA = "feed_id bigint, id string, slot bigint, hour bigint"

# Only legacy tables populate `first_in_next`: they store a slot's first arrival in the previous slot.
_ARRIVAL_TIME_COLUMNS = ["first_in_slot", "last_in_slot", "first_in_next"]

# Larger blocks replicate fewer arrivals to the previous block, but increase join fan-out per send.
_SLOTS_PER_BLOCK = 8
_BLOCK_KEYS = ["feed_id", "id", "block"]

# Without this, cached data keeps every shuffle partition and a small batch writes a file for each.
_COALESCE_CACHED_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class OverdueDeliveries(StreamJob):
    """Tracks successful sends whose record did not arrive within `deadline` seconds.

    A stream-stream outer join would need a watermark and would therefore miss late data. Instead,
    time is bucketed into slots of `deadline` seconds. A matching record falls either later in the
    send's slot or early in the next, so only the first and last arrival per feed, id and slot are
    stored. Sends are joined to arrivals on blocks of a few slots, which bounds the work per send
    even for hot ids. Each batch reads only the stored hours it affects.
    """

    default_interval = CLEANSE_INTERVAL

    def __init__(
        self, spark: SparkSession, folder: str, deadline: int = CLEANSE_INTERVAL
    ) -> None:
        super().__init__(spark, folder)
        self.deadline = deadline
        self._arrivals = MergeTable(
            spark,
            f"{folder}/arrivals",
            ", ".join(
                [_SLOT_SCHEMA, *(f"{name} timestamp" for name in _ARRIVAL_TIME_COLUMNS)]
            ),
            _merge_arrivals,
            sort_by=["hour"],
        )
        # `listed` is a delta: +1 inserts a pending send and -1 retracts it.
        self._waiting = MergeTable(
            spark,
            f"{folder}/waiting",
            f"{_SLOT_SCHEMA}, seq bigint, published_at timestamp, listed bigint",
            _merge_pending_sends,
            sort_by=["hour"],
        )

    def writer(self, log: DataFrame, records: DataFrame) -> DataStreamWriter:
        """Consume the parsed log and the arriving records."""
        sends = filter_valid_time(log.filter(succeeded()))
        events = sends.select("feed_id", "id", "seq", "published_at").unionByName(
            records.select("feed_id", "id", "ingest_ts"), allowMissingColumns=True
        )
        return events.filter(F.isnotnull("id")).writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        """Return the sends that have no matching record so far."""
        return self._waiting.read().select("seq", "feed_id", "id", "published_at")

    def _slot_of(self, timestamp_col: str) -> Column:
        return floor_div(F.unix_seconds(timestamp_col), self.deadline)

    def _hour_of(self, slot: Column) -> Column:
        return floor_div(slot * self.deadline, SECONDS_PER_HOUR)

    def _slotted(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        slotted_df = df.withColumn("slot", self._slot_of(timestamp_col))
        return slotted_df.withColumn("hour", self._hour_of(F.col("slot")))

    def _store(self, events: DataFrame, batch_id: int) -> None:
        new_sends = self._slotted(
            events.filter(F.isnotnull("seq")).drop("ingest_ts"), "published_at"
        )
        records = self._slotted(events.filter(F.isnull("seq")), "ingest_ts")
        time_exprs = (
            F.col("ingest_ts"),
            F.col("ingest_ts"),
            F.lit(None).cast("timestamp"),
        )
        new_arrivals = _merge_arrivals(
            records.withColumns(dict(zip(_ARRIVAL_TIME_COLUMNS, time_exprs)))
        )
        with (
            default_settings(events.sparkSession, _COALESCE_CACHED_SETTINGS),
            cached(events),
            cached(new_arrivals),
        ):
            hour_filter = self._touched(events)
            sends = (
                self._waiting.read()
                .filter(hour_filter)
                .unionByName(new_sends, allowMissingColumns=True)
            )
            # Table files are listed before the load, so this batch's arrivals are not read back.
            arrivals = (
                self._arrivals.read().filter(hour_filter).unionByName(new_arrivals)
            )
            self._arrivals.load(new_arrivals, batch_id)
            self._waiting.load(
                self._changes(self._with_arrival(sends, arrivals)), batch_id
            )

    def _touched(self, events: DataFrame) -> Column:
        """Build a pruning filter for the stored hours that may hold matches for these events."""
        if not self._arrivals.next_load():
            return F.lit(False)
        start_slot = F.coalesce(
            self._slot_of("published_at"), self._slot_of("ingest_ts") - 1
        )
        slots = events.select(
            F.explode(F.array(start_slot, start_slot + 1)).alias("slot")
        )
        return build_pruning_filter(
            slots.withColumn("hour", self._hour_of(F.col("slot"))), "hour"
        )

    def _with_arrival(self, sends: DataFrame, arrivals: DataFrame) -> DataFrame:
        """Add `arrived_at`: the block's first arrival at or after the send, or its last if none."""
        sends = sends.withColumn("block", floor_div("slot", _SLOTS_PER_BLOCK))
        # A block has only a few timestamps per slot, and the filter keeps exactly one row per send.
        candidates = skew_aware_join(
            sends, self._timelines(arrivals), _BLOCK_KEYS, spread_by="seq"
        )
        too_late = F.col("previous_at") >= F.col("published_at")
        too_early = (F.col("arrived_at") < F.col("published_at")) & F.isnotnull(
            "next_at"
        )
        return candidates.filter(~F.coalesce(too_early | too_late, F.lit(False)))

    def _timelines(self, arrivals: DataFrame) -> DataFrame:
        """Return the arrival times in each block and the slot after it, with their lag and lead."""
        arrival_times = arrivals.withColumn(
            "arrived_at", F.explode(F.array_distinct(F.array(*_ARRIVAL_TIME_COLUMNS)))
        )
        slot = self._slot_of("arrived_at")
        blocks = F.sequence(
            *(floor_div(bound, _SLOTS_PER_BLOCK) for bound in (slot - 1, slot))
        )
        block_arrivals = arrival_times.filter(F.isnotnull("arrived_at")).withColumn(
            "block", F.explode(blocks)
        )
        block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("arrived_at")
        return block_arrivals.select(
            *_BLOCK_KEYS,
            "arrived_at",
            F.lag("arrived_at").over(block_window).alias("previous_at"),
            F.lead("arrived_at").over(block_window).alias("next_at"),
        )

    def _changes(self, sends: DataFrame) -> DataFrame:
        """Emit +1 for each new unmatched send and -1 for each pending send that now has a match."""
        due_at = F.timestamp_seconds(F.unix_seconds("published_at") + self.deadline)
        is_on_time = F.col("arrived_at").between(F.col("published_at"), due_at)
        delta = F.when(is_on_time, 0).otherwise(1) - F.coalesce("listed", F.lit(0))
        return sends.withColumn("listed", delta).filter(F.col("listed") != 0)


def _merge_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*_SLOT_KEYS).agg(
        F.min("first_in_slot").alias("first_in_slot"),
        F.max("last_in_slot").alias("last_in_slot"),
        F.min("first_in_next").alias("first_in_next"),
    )


def _merge_pending_sends(changes: DataFrame) -> DataFrame:
    net_changes = changes.groupBy(*_SLOT_KEYS, "seq", "published_at").agg(
        F.sum("listed").alias("listed")
    )
    return net_changes.filter(F.col("listed") != 0)
