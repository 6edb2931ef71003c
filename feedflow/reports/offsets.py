"""Offset completeness and consumer lag reports for messages fetched from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.config import STALE_THRESHOLD
from feedflow.functions.columns import floor_div, zero_if_null
from feedflow.functions.times import epoch_hour, hour_start
from feedflow.operators.ordered import BlockPartitioner, max_before


def audit_offsets(fetches: DataFrame, late_after: int = STALE_THRESHOLD) -> DataFrame:
    """Count offset gaps, duplicate fetches and late messages per topic partition.

    A message is late if one at a smaller offset was created more than `late_after` seconds later.
    """
    partition_keys = ["topic", "partition_no"]
    messages = fetches.groupBy(*partition_keys, "offset_no").agg(
        F.count("*").alias("fetches"),
        F.min(F.unix_micros("message_ts")).alias("created"),
    )
    with_previous = BlockPartitioner.by_sample(
        fetches, partition_keys, ["offset_no"]
    ).scan(
        messages,
        previous_offset=max_before("offset_no"),
        newest_before=max_before("created"),
    )
    gap_size = zero_if_null(F.col("offset_no") - F.col("previous_offset") - 1)
    is_late = F.col("newest_before") - F.col("created") > late_after * 1_000_000
    return with_previous.groupBy(*partition_keys).agg(
        F.sum("fetches").alias("fetched"),
        F.count("*").alias("messages"),
        (F.sum("fetches") - F.count("*")).alias("refetched"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.sum(gap_size).alias("missing_offsets"),
        F.count_if(gap_size > 0).alias("holes"),
        F.max(gap_size).alias("longest_hole"),
        F.count_if(is_late).alias("late_messages"),
    )


def compute_hourly_lag(fetches: DataFrame) -> DataFrame:
    """Compute each partition's lag at the end of every hour with an appended or consumed message.

    Messages are aggregated by hour before any sort, so each window has at most one row per hour.
    """
    partition_keys = ["topic", "partition_no"]
    messages = fetches.groupBy(*partition_keys, "offset_no").agg(
        F.min("appended_at").alias("appended_at"),
        F.greatest(F.min("appended_at"), F.min("fetched_at")).alias("consumed_at"),
    )
    is_consumed = F.col("is_consumed")
    events = messages.withColumn("is_consumed", F.explode(F.lit([False, True])))
    event_time = F.when(is_consumed, F.col("consumed_at")).otherwise(
        F.col("appended_at")
    )
    hourly_stats = events.groupBy(
        *partition_keys, epoch_hour(event_time).alias("hour")
    ).agg(
        F.count_if(~is_consumed).alias("appended"),
        F.count_if(is_consumed).alias("consumed"),
        F.max("offset_no").alias("newest"),
        F.max(F.when(is_consumed, F.col("offset_no"))).alias("newest_consumed"),
        F.min(F.when(is_consumed, F.col("appended_at"))).alias("waited_since"),
    )

    partition_window = Window.partitionBy(*partition_keys)
    running_window = partition_window.orderBy("hour")
    following_window = partition_window.orderBy(F.desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    latest_offset, consumed_offset = (
        F.max(name).over(running_window) for name in ("newest", "newest_consumed")
    )
    backlog = F.sum(F.col("appended") - F.col("consumed")).over(running_window)
    # If there is a backlog, its oldest message is the earliest appended of those consumed later.
    oldest_pending_at = F.when(
        backlog > 0, F.min("waited_since").over(following_window)
    )
    wait_micros = F.unix_micros(hour_start(F.col("hour") + 1)) - F.unix_micros(
        oldest_pending_at
    )
    return hourly_stats.select(
        *partition_keys,
        hour_start("hour").alias("hour_start"),
        "appended",
        "consumed",
        latest_offset.alias("newest_offset"),
        consumed_offset.alias("consumed_offset"),
        (latest_offset - consumed_offset).alias("offset_lag"),
        backlog.alias("waiting"),
        floor_div(wait_micros, 1_000_000).alias("oldest_wait_seconds"),
    )
