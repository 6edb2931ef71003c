"""Streaming jobs over the parsed publish log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedflow.config import STALE_THRESHOLD
from feedflow.functions.log_lines import liveness
from feedflow.functions.times import elapsed_seconds, instant
from feedflow.reports.pacing import merge_sessions, sessions, with_publish_rate
from feedflow.sources.publish_log import failed, filter_known_outcome, filter_valid_time
from feedflow.streaming.job import SummaryJob


class LivenessTracker(SummaryJob):
    """Tracks each feed's latest publish attempt.

    An idle feed triggers no batches, so a stored label would never change to stale. Only the
    attempt is stored, and `liveness` computes the label at read time.
    """

    schema = "feed_id bigint, latest struct<seq: bigint, id: string, status: string, at: timestamp>"

    def writer(self, log: DataFrame) -> DataStreamWriter:
        """Run a stateful aggregation with one row per feed and store the feeds each batch updates."""
        attempt = F.struct("seq", "id", "status", F.col("published_at").alias("at"))
        attempts = log.select(
            "feed_id", F.when(F.isnotnull("published_at"), attempt).alias("latest")
        )
        return super().writer(self.merge(attempts)).outputMode("update")

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Return the batch unchanged, since the streaming query has already aggregated it."""
        return batch

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Keep each feed's attempt with the highest `seq`, regardless of arrival order."""
        return summaries.groupBy("feed_id").agg(F.max("latest").alias("latest"))

    def liveness(
        self, as_of: datetime | None = None, stale_after: int = STALE_THRESHOLD
    ) -> DataFrame:
        """Return each feed's latest attempt with its age and liveness at `as_of` (default: now)."""
        age = elapsed_seconds("latest.at", instant(as_of or datetime.now(UTC)))
        return self.read().select(
            "feed_id",
            F.col("latest.id").alias("latest_id"),
            F.col("latest.status").alias("latest_status"),
            F.col("latest.at").alias("latest_published_at"),
            age.alias("age_seconds"),
            liveness(age, stale_after).alias("liveness"),
        )


class FailureRateWindows(SummaryJob):
    """Counts each feed's attempts and failures in sliding windows of publish time."""

    schema = "feed_id bigint, window_start timestamp, attempts bigint, failed bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ) -> None:
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Count the batch's attempts and failures per feed and window."""
        windows = filter_valid_time(filter_known_outcome(batch)).groupBy(
            "feed_id", F.window("published_at", self.length, self.slide)
        )
        counts = windows.agg(
            F.count("*").alias("attempts"), F.count_if(failed()).alias("failed")
        )
        return counts.withColumn("window_start", F.col("window.start"))

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Sum the partial counts for each feed and window."""
        return summaries.groupBy("feed_id", "window_start").agg(
            F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed")
        )

    def read(self) -> DataFrame:
        """Return the windows with their `failure_rate`."""
        return (
            super()
            .read()
            .withColumn("failure_rate", F.col("failed") / F.col("attempts"))
        )


class PublishSessions(SummaryJob):
    """Sessionizes each feed's publish attempts. A late event can merge two stored sessions."""

    schema = "feed_id bigint, started_at timestamp, ended_at timestamp, attempts bigint, failed bigint"

    def __init__(
        self, spark: SparkSession, folder: str, gap: int = STALE_THRESHOLD
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Compute the sessions within a single batch."""
        return sessions(batch, self.gap)

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge sessions from different batches that overlap or fall within the session gap."""
        return merge_sessions(summaries, self.gap)

    def read(self) -> DataFrame:
        """Return all sessions, including open ones, with their publish rate."""
        return with_publish_rate(super().read())
