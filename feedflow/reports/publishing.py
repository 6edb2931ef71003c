"""Reports on the parsed publish log: statuses, freshness, failure streaks, retries and integrity."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.config import FRESH_THRESHOLD, STALE_THRESHOLD
from feedflow.functions.log_lines import gate_open
from feedflow.functions.times import (
    elapsed_seconds,
    end_of_day,
    instant,
    next_timestamp_at_or_after,
    utc_day,
)
from feedflow.operators.ordered import BlockPartitioner, last_before, max_before
from feedflow.operators.skew import skew_aware_join
from feedflow.operators.transfer import aggregate_attempts
from feedflow.schemas import FAILURE, SUCCESS
from feedflow.sources.publish_log import failed, succeeded, filter_known_outcome


def compute_status_shares(log: DataFrame) -> DataFrame:
    """Count attempts per day and status, with each status's share of the daily total."""
    counts = log.groupBy("log_date", "status").agg(F.count("*").alias("attempts"))
    totals = counts.groupBy(F.col("log_date").alias("day")).agg(
        F.sum("attempts").alias("total")
    )
    # `totals` has one row per calendar day. A null-safe join adds no filter to either side, so
    # both sides reuse a single scan of the log.
    joined = counts.join(
        F.broadcast(totals), F.col("log_date").eqNullSafe(F.col("day")), "left"
    )
    share = F.col("attempts") / F.col("total")
    return joined.select("log_date", "status", "attempts", share.alias("share"))


def evaluate_daily_freshness_gates(
    log: DataFrame,
    fresh_within: int = FRESH_THRESHOLD,
    stale_after: int = STALE_THRESHOLD,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each daily log's latest publish age and gate state, at `as_of` or the end of its day."""
    latest = aggregate_attempts(log, ["feed_id", "log_date"])
    as_of_ts = end_of_day("log_date") if as_of is None else instant(as_of)
    age = elapsed_seconds("latest_published_at", as_of_ts)
    return latest.select(
        "feed_id",
        "log_date",
        "latest_seq",
        "latest_published_at",
        age.alias("age_seconds"),
        gate_open(age, fresh_within, stale_after).alias("gate_open"),
    )


def evaluate_gates_at(
    log: DataFrame,
    as_of: datetime,
    fresh_within: int = FRESH_THRESHOLD,
    stale_after: int = STALE_THRESHOLD,
    also_for: DataFrame | None = None,
) -> DataFrame:
    """Return each feed's `age_seconds` and `gate_open`, based on its latest publish up to `as_of`.

    A feed with no such publish has a null age and a closed gate. `also_for` lists feeds to include
    even if they are missing from the log.
    """
    if also_for is not None:
        log = log.unionByName(also_for.select("feed_id"), allowMissingColumns=True)
    as_of_ts = instant(as_of)
    latest = F.max_by(
        "published_at", F.when(F.col("published_at") <= as_of_ts, F.col("seq"))
    )
    ages = log.groupBy("feed_id").agg(
        elapsed_seconds(latest, as_of_ts).alias("age_seconds")
    )
    is_open = gate_open("age_seconds", fresh_within, stale_after)
    return ages.withColumn("gate_open", F.coalesce(is_open, F.lit(False)))


def select_last_publishes(
    log: DataFrame, timestamps: Collection[datetime]
) -> DataFrame:
    """Compact the log while preserving the result of `evaluate_gates_at` at each of `timestamps`.

    The timestamps define time buckets, and only a feed's last line per bucket can affect a gate.
    """
    buckets = log.groupBy(
        "feed_id", next_timestamp_at_or_after("published_at", timestamps).alias("until")
    )
    return buckets.agg(
        F.max("seq").alias("seq"), F.max_by("published_at", "seq").alias("published_at")
    ).drop("until")


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Return each feed's runs of consecutive failures, and whether each ended in a success."""
    attempts = filter_known_outcome(log).select(
        "feed_id",
        "seq",
        failed().alias("failed"),
        F.when(failed(), F.col("published_at")).alias("failed_at"),
    )
    with_previous = BlockPartitioner.by_sample(log, ["feed_id"], ["seq"]).scan(
        attempts,
        last_success=max_before(F.when(~F.col("failed"), F.col("seq"))),
        after_failure=last_before("failed"),
    )
    # A streak's failures and the success that ends it all have the same `last_success`.
    streaks = with_previous.filter(F.col("failed") | F.col("after_failure"))
    failed_seq = F.when(F.col("failed"), F.col("seq"))
    streak_stats = streaks.groupBy("feed_id", "last_success").agg(
        F.min(failed_seq).alias("first_seq"),
        F.max(failed_seq).alias("last_seq"),
        F.count(failed_seq).alias("failures"),
        F.min("failed_at").alias("started_at"),
        F.max("failed_at").alias("ended_at"),
        F.bool_or(~F.col("failed")).alias("recovered"),
    )
    return streak_stats.drop("last_success")


def compute_retry_outcomes(log: DataFrame) -> DataFrame:
    """Report whether and when a retry succeeded for each feed and id with at least one failure."""
    keys = ["feed_id", "id"]
    attempts = filter_known_outcome(log).filter(F.col("id").isNotNull())
    first_failures = (
        attempts.filter(failed())
        .groupBy(*keys)
        .agg(
            F.min("seq").alias("first_failure_seq"),
            F.min_by("published_at", "seq").alias("first_failed_at"),
        )
    )
    with_first_failure = skew_aware_join(
        attempts, first_failures, keys, spread_by="seq", how="inner"
    )

    recovery_seq = F.when(
        succeeded() & (F.col("seq") > F.col("first_failure_seq")), F.col("seq")
    )
    seconds_since_failure = elapsed_seconds("first_failed_at", "published_at")
    return with_first_failure.groupBy(*keys).agg(
        F.count("*").alias("attempts"),
        F.count_if(failed()).alias("failures"),
        F.min("first_failure_seq").alias("first_failure_seq"),
        F.min(recovery_seq).alias("recovery_seq"),
        F.min_by(seconds_since_failure, recovery_seq).alias("seconds_to_recover"),
        F.when(F.max_by(failed(), "seq"), FAILURE)
        .otherwise(SUCCESS)
        .alias("last_status"),
    )


def check_log_integrity(log: DataFrame) -> DataFrame:
    """Count the malformed, wrong-day, out-of-order and duplicate lines in each daily log."""
    group_keys = ["feed_id", "log_date"]
    lines = log.select(*group_keys, "seq", "id", "status", "stamp", "published_at")
    with_previous = BlockPartitioner.by_sample(log, group_keys, ["seq"]).scan(
        lines, previous_at=last_before("published_at")
    )

    def count_violations(condition: Column) -> Column:
        return F.count("*") - F.count_if(condition)

    return with_previous.groupBy(*group_keys).agg(
        F.count("*").alias("attempts"),
        count_violations(F.col("id").isNotNull()).alias("missing_id"),
        count_violations(succeeded() | failed()).alias("unknown_status"),
        count_violations(F.col("published_at").isNotNull()).alias("invalid_time"),
        F.count_if(utc_day("published_at") != F.col("log_date")).alias("other_day"),
        F.count_if(F.col("published_at") < F.col("previous_at")).alias("backwards"),
        (F.count("*") - F.count_distinct(F.struct("id", "status", "stamp"))).alias(
            "repeated"
        ),
    )
