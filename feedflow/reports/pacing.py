"""Publish cadence reports: gaps, stalls, uptime and sessions per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.config import STALE_THRESHOLD
from feedflow.functions.columns import floor_div
from feedflow.functions.times import SECONDS_PER_DAY, elapsed_seconds, utc_day
from feedflow.operators.ranking import duration_quantiles
from feedflow.sources.publish_log import failed, filter_valid_time

_SECONDS_PER_MINUTE = 60


def compute_publish_gaps(log: DataFrame) -> DataFrame:
    """Return each second in which a feed published, its `attempts` and the gap since the previous.

    The window is partitioned by feed and day, which caps each partition at 86,400 rows. Only the
    first row of each day then needs a lookup into the feed's previous day.
    """
    counts_per_second = (
        filter_valid_time(log)
        .groupBy("feed_id", "published_at")
        .agg(F.count("*").alias("attempts"))
    )
    day_window = Window.partitionBy("feed_id", utc_day("published_at"))
    within_day = counts_per_second.withColumns(
        {
            "previous_at": F.lag("published_at").over(
                day_window.orderBy("published_at")
            ),
            "day_ended_at": F.max("published_at").over(day_window),
        }
    )
    feed_window = Window.partitionBy("feed_id").orderBy("published_at")
    first_of_day = within_day.filter(F.col("previous_at").isNull())
    across_days = first_of_day.withColumn(
        "previous_at", F.lag("day_ended_at").over(feed_window)
    )
    with_previous = within_day.filter(F.col("previous_at").isNotNull()).unionByName(
        across_days
    )
    gap = elapsed_seconds("previous_at", "published_at")
    return with_previous.withColumn("gap_seconds", gap).drop("day_ended_at")


def find_stalls(log: DataFrame, threshold_seconds: int = STALE_THRESHOLD) -> DataFrame:
    """Return the gaps between a feed's consecutive publishes that exceed `threshold_seconds`."""
    return (
        compute_publish_gaps(log)
        .filter(F.col("gap_seconds") > threshold_seconds)
        .select(
            "feed_id",
            F.col("previous_at").alias("stalled_after"),
            F.col("published_at").alias("resumed_at"),
            "gap_seconds",
        )
    )


def compute_gap_quantiles(log: DataFrame) -> DataFrame:
    """Compute publish gap percentiles per feed. Publishes in the same second have a gap of 0."""
    since_previous = F.struct(
        F.col("gap_seconds").alias("seconds"), F.lit(1).alias("weight")
    )
    same_second = F.struct(
        F.lit(0).alias("seconds"), (F.col("attempts") - 1).alias("weight")
    )
    gaps = compute_publish_gaps(log).select(
        "feed_id", F.inline(F.array(since_previous, same_second))
    )
    percentiles = {
        "p50_seconds": 50,
        "p90_seconds": 90,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    quantiles = duration_quantiles(
        gaps.filter(F.col("weight") > 0), ["feed_id"], percentiles
    )
    with_gaps = quantiles.filter(F.col("measured") > 0)
    return with_gaps.select("feed_id", F.col("measured").alias("gaps"), *percentiles)


def compute_uptime(log: DataFrame, stale_after: int = STALE_THRESHOLD) -> DataFrame:
    """Count the seconds per day during which a feed's latest publish was not stale.

    Each publish sets a bit for every second it covers, in one 60-bit mask per minute. Masks are
    combined with bitwise OR before the shuffle, so overlaps count once and no sort is needed.
    """
    first_second = F.unix_seconds("published_at")
    last_second = first_second + stale_after
    minutes = F.sequence(
        floor_div(first_second, _SECONDS_PER_MINUTE),
        floor_div(last_second, _SECONDS_PER_MINUTE),
    )
    covered_minutes = filter_valid_time(log).withColumn("minute", F.explode(minutes))

    minute_start = F.col("minute") * _SECONDS_PER_MINUTE
    start_bit = F.greatest(first_second - minute_start, F.lit(0)).cast("int")
    end_bit = F.least(last_second - minute_start + 1, F.lit(_SECONDS_PER_MINUTE)).cast(
        "int"
    )
    one = F.lit(1).cast("long")
    mask = F.call_function("shiftleft", one, end_bit) - F.call_function(
        "shiftleft", one, start_bit
    )
    masks = covered_minutes.groupBy("feed_id", "minute").agg(
        F.bit_or(mask).alias("mask")
    )

    live_date = utc_day(F.timestamp_seconds(minute_start)).alias("live_date")
    daily_uptime = masks.groupBy("feed_id", live_date).agg(
        F.sum(F.bit_count("mask")).alias("live_seconds")
    )
    return daily_uptime.withColumn(
        "live_share", F.col("live_seconds") / SECONDS_PER_DAY
    )


def sessions(log: DataFrame, max_gap: int = STALE_THRESHOLD) -> DataFrame:
    """Sessionize each feed's publishes, with `attempts` and `failed` counts per session."""
    counts_per_second = (
        filter_valid_time(log)
        .groupBy("feed_id", F.col("published_at").alias("started_at"))
        .agg(F.count("*").alias("attempts"), F.count_if(failed()).alias("failed"))
    )
    return _merge_intervals(
        counts_per_second.withColumn("ended_at", F.col("started_at")), max_gap
    )


def merge_sessions(
    partial_sessions: DataFrame, max_gap: int = STALE_THRESHOLD
) -> DataFrame:
    """Merge sessions computed on separate parts of a log into sessions for the whole log."""
    start = F.unix_seconds("started_at")
    end = F.unix_seconds("ended_at")
    by_day = partial_sessions.withColumn(
        "midnight",
        F.explode(
            F.sequence(
                start - F.pmod(start, F.lit(SECONDS_PER_DAY)),
                end,
                F.lit(SECONDS_PER_DAY),
            )
        ),
    )
    midnight = F.col("midnight")
    first_day_flag = (midnight <= start).cast("long")
    daily_intervals = by_day.select(
        "feed_id",
        F.timestamp_seconds(F.greatest(start, midnight)).alias("started_at"),
        F.timestamp_seconds(F.least(end, midnight + SECONDS_PER_DAY)).alias("ended_at"),
        (F.col("attempts") * first_day_flag).alias("attempts"),
        (F.col("failed") * first_day_flag).alias("failed"),
    )
    return _merge_intervals(daily_intervals, max_gap)


def with_publish_rate(sessions_df: DataFrame) -> DataFrame:
    """Add each session's publish rate as `per_second`, which is null if its duration is zero."""
    duration = elapsed_seconds("started_at", "ended_at")
    return sessions_df.withColumn(
        "per_second", F.try_divide(F.col("attempts") - 1, duration)
    )


def _merge_intervals(intervals: DataFrame, max_gap: int) -> DataFrame:
    """Merge a feed's intervals that are at most `max_gap` apart. Inputs must not cross midnight.

    Intervals are first merged within each day. Those near a day boundary, at most two per day,
    are then merged across days.
    """
    per_day = _merge_intervals_within(
        intervals.withColumn("day", utc_day("started_at")), ["day"], max_gap
    )
    second_of_day = F.pmod(F.unix_seconds("started_at"), F.lit(SECONDS_PER_DAY))
    timeout_second = second_of_day + elapsed_seconds("started_at", "ended_at") + max_gap
    near_midnight = (second_of_day <= max_gap) | (timeout_second >= SECONDS_PER_DAY)
    with_partition_key = per_day.withColumn(
        "alone", F.when(~near_midnight, F.col("started_at"))
    )
    return _merge_intervals_within(with_partition_key, ["alone"], max_gap)


def _merge_intervals_within(
    intervals: DataFrame, partition_cols: list[str], max_gap: int
) -> DataFrame:
    window = Window.partitionBy("feed_id", *partition_cols).orderBy(
        F.unix_seconds("started_at")
    )
    previous_end = F.max("ended_at").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.coalesce(
        elapsed_seconds(previous_end, "started_at") <= max_gap, F.lit(False)
    )
    with_boundaries = intervals.withColumn(
        "opens", F.when(~is_within_gap, F.col("started_at"))
    )
    sessionized = with_boundaries.withColumn("started_at", F.max("opens").over(window))
    merged = sessionized.groupBy("feed_id", *partition_cols, "started_at").agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed"),
    )
    return merged.drop(*partition_cols)
