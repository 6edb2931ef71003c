"""Reports on the publish log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedflow.config import FRESH_THRESHOLD, STALE_THRESHOLD
from feedflow.reports import pacing, publishing
from feedflow.schemas import FAILURE
from feedflow.sources.publish_log import with_status
from feedflow.sources.tables import Tables
from feedflow.storage.scratch import create_scratch_folder
from feedflow.streaming.publishing import FailureRateWindows, PublishSessions


def scan_publish_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank log line into its fields.

    Missing or empty fields are null. `published_at` is also null if the timestamp is
    invalid.
    """
    return Tables(spark, data_dir).log().drop("line")


def filter_by_status(
    spark: SparkSession, data_dir: str, *, status: str = FAILURE
) -> DataFrame:
    """Return the publish attempts with the given status (default: failures).

    Matching is case-sensitive. An attempt is included even if its id succeeded later.
    """
    attempts = with_status(Tables(spark, data_dir).log(), status)
    return attempts.select("seq", "feed_id", "log_date", "id", "published_at")


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each day's attempts by status.

    Unknown statuses are reported verbatim, and lines without a status are grouped under null.
    """
    return publishing.compute_status_shares(Tables(spark, data_dir).log())


def publish_age_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    fresh_within: int = FRESH_THRESHOLD,
    stale_after: int = STALE_THRESHOLD,
) -> DataFrame:
    """Evaluate each feed's freshness gate at the end of each day, or at `as_of`.

    `gate_open` is false while the last publish is between `fresh_within` and `stale_after` seconds
    old, because the next publish is then imminent.
    """
    return publishing.evaluate_daily_freshness_gates(
        Tables(spark, data_dir).log(), fresh_within, stale_after, as_of
    )


def publish_log_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run integrity checks on each daily log.

    Counts lines with a missing id, an unknown status, an invalid timestamp or a timestamp from
    another day, as well as out-of-order and duplicate lines.
    """
    return publishing.check_log_integrity(Tables(spark, data_dir).log())


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per streak of consecutive failures in a feed. Long streaks indicate outages.

    Only a success ends a streak; `recovered` indicates whether the streak has ended.
    """
    return publishing.find_failure_streaks(Tables(spark, data_dir).log())


def publish_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry outcome for each feed and id with at least one failed attempt.

    Includes the first failure, the first subsequent success, the seconds between them and the last
    status.
    """
    return publishing.compute_retry_outcomes(Tables(spark, data_dir).log())


def publish_stalls(
    spark: SparkSession, data_dir: str, *, stale_after: int = STALE_THRESHOLD
) -> DataFrame:
    """Return the start, end and duration of each publishing gap that made a feed stale."""
    return pacing.find_stalls(Tables(spark, data_dir).log(), stale_after)


def feed_uptime(
    spark: SparkSession, data_dir: str, *, stale_after: int = STALE_THRESHOLD
) -> DataFrame:
    """Return each feed's daily uptime, in seconds and as a share of the day.

    A feed is live for the second of a publish plus `stale_after` seconds, even across midnight.
    """
    return pacing.compute_uptime(Tables(spark, data_dir).log(), stale_after)


def approx_publish_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90, p99 and maximum gap between each feed's publishes, in seconds.

    Useful for tuning `stale_after`. Gaps are whole seconds, so their histogram is small and the
    quantiles are exact.
    """
    return pacing.compute_gap_quantiles(Tables(spark, data_dir).log())


def stream_failure_rate_windows(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute each feed's failure rate over ten-minute windows that slide every five minutes."""
    windows = FailureRateWindows(
        spark, folder or create_scratch_folder(spark, "failure-rates")
    )
    return windows.catch_up(Tables(spark, data_dir).log_stream()).read()


def stream_publish_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    stale_after: int = STALE_THRESHOLD,
    folder: str | None = None,
) -> DataFrame:
    """Sessionize each feed's publishes and return the attempt count and pace per session.

    A session ends when the feed goes stale. Open sessions are included.
    """
    sessions = PublishSessions(
        spark, folder or create_scratch_folder(spark, "sessions"), stale_after
    )
    return sessions.catch_up(Tables(spark, data_dir).log_stream()).read()
