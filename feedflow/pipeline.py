"""The four stages of a feed, wired together from one set of settings."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedflow.config import Settings
from feedflow.functions.columns import zero_if_null
from feedflow.functions.times import utc_day
from feedflow.operators.slices import collect_distinct_days, filter_by_days
from feedflow.plans.maintenance import export_days
from feedflow.plans.monitor import Monitor, with_liveness
from feedflow.plans.producer import IncompletePublish, Producer
from feedflow.reports.publishing import evaluate_gates_at
from feedflow.schemas import CLEAN_FIELDS, COMPOSITE_SEQ_TYPE
from feedflow.sources.tables import Tables
from feedflow.sources.topic import FolderTopic, KafkaTopic, Topic, topic_order
from feedflow.storage import filesystem
from feedflow.storage.partitioned import PartitionedDataset
from feedflow.streaming.consumer import Consumer
from feedflow.streaming.dashboard import PROCESSED, DashboardSeries
from feedflow.streaming.etl import IncrementalEtl
from feedflow.streaming.job import BatchPreview
from feedflow.streaming.monitor import LiveMonitor


class Pipeline:
    """Producer, consumer, cleansing and monitor stages under one root directory.

    Stages communicate only through the topic and storage, so each can also run as a separate
    application and be restarted independently.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        root = settings.root
        self.spark = spark
        self.settings = settings
        acks_path = f"{root}/acknowledged_writes"
        self.topic: Topic = (
            KafkaTopic(
                spark,
                settings.brokers,
                settings.topic,
                settings.kafka_options,
                acks_path,
            )
            if settings.brokers
            else FolderTopic(spark, f"{root}/topics", settings.topic)
        )
        self.producer = Producer.in_folder(
            spark, f"{root}/producer", self.topic, settings.topic_writes
        )
        self.consumer = Consumer(spark, f"{root}/landing", refetches=False)
        self.etl = IncrementalEtl(spark, f"{root}/cleansed", COMPOSITE_SEQ_TYPE)
        self.monitor = Monitor(
            spark, f"{root}/monitor", settings.stale_after, settings.report_per_feed
        )
        self.live_monitor = LiveMonitor(
            spark, f"{root}/live_monitor", COMPOSITE_SEQ_TYPE
        )
        self.dashboard = DashboardSeries(spark, f"{root}/dashboard")
        self._ledgers = Tables(spark, settings.ledger_tables or root)
        self._landed_preview = BatchPreview(spark, f"{root}/previews/landed", "Landed")
        self._cleansed_preview = BatchPreview(
            spark, f"{root}/previews/cleansed", "Cleansed"
        )

    def run(self, documents: DataFrame, run_id: str | None = None) -> DataFrame:
        """Run documents through all four stages and return the stored report.

        Only the days these documents cover are read and recomputed. If a topic write fails, the
        other stages still process what was sent, and IncompletePublish is raised at the end.

        To resume after that or any interruption, call again with the same `run_id`. The producer
        sends the missing messages, and the other stages resume from their checkpoints.
        """
        try:
            days = self._publish_once(documents, run_id or uuid.uuid4().hex)
        except IncompletePublish as exc:
            self._process(collect_distinct_days(exc.attempts, "log_date"))
            raise
        self._process(days)
        return self.monitor.report.read()

    def consume(self) -> None:
        """Write new topic messages to the landing zone."""
        self.consumer.catch_up(self.topic.subscribe())
        if self.settings.preview:
            self._landed_preview.catch_up(self.consumer.read_stream())

    def cleanse(self) -> None:
        """Cleanse the newly landed payloads and append them to the daily dataset."""
        self.etl.catch_up(self._landed_lines())
        if self.settings.preview:
            self._cleansed_preview.catch_up(self.etl.daily.read_stream())

    def report(
        self, day: date | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Rebuild and return the report for one day, or all, from the stored log and datasets."""
        self._refresh(_to_day_list(day), as_of)
        return self.monitor.report.read_days(_to_day_list(day))

    def series(self, day: date | None = None, live: bool = False) -> DataFrame:
        """Return the chart series for one day or all, stored by `report` (`follow` if `live`)."""
        return (
            self.dashboard.read(day) if live else self.monitor.series(_to_day_list(day))
        )

    def gates(self, as_of: datetime | None = None) -> DataFrame:
        """Return each feed's publish age and gate status at `as_of` (default: now)."""
        thresholds = self.settings.fresh_within, self.settings.stale_after
        return evaluate_gates_at(
            self.producer.log.read(), as_of or datetime.now(UTC), *thresholds
        )

    def export(self, day: date | None = None) -> PartitionedDataset:
        """Write the records of one day, or of each day, to that day's consolidated export."""
        lines = self._records(_to_day_list(day)).select(
            F.col("ingest_date").alias("folder_date"),
            F.to_json(F.struct(*CLEAN_FIELDS)).alias("line"),
        )
        return export_days(lines, f"{self.settings.root}/export")

    def follow(self) -> list[StreamingQuery]:
        """Start consumer, cleansing, live report and live series queries on their own triggers."""
        settings = self.settings
        queries = [
            self.consumer.start(self.topic.subscribe(), every=settings.consume_every),
            self.etl.start(self._landed_lines(), every=settings.cleanse_every),
        ]
        log = self.producer.log.read_stream()
        records = self.etl.daily.read_stream()
        ledger = self._ledgers.stream("processed_ledger", optional=True)
        queries += [
            self.live_monitor.start(log, records, every=settings.monitor_every),
            self.dashboard.start(log, records, ledger, every=settings.monitor_every),
        ]
        if settings.preview:
            landed = self.consumer.read_stream()
            queries += [
                self._landed_preview.start(landed, every=settings.consume_every),
                self._cleansed_preview.start(records, every=settings.cleanse_every),
            ]
        return queries

    def live_report(self, as_of: datetime | None = None) -> DataFrame:
        """Return the report maintained by `follow`, with liveness at `as_of` (default: now).

        It counts every attempt it has seen, including those that a rerun has since deleted.
        """
        report = self.live_monitor.read()
        if self.settings.ledger_tables:
            counts = self.dashboard.read().filter(F.col("series") == PROCESSED)
            joined = report.join(counts, ["feed_id", "report_date"], "left")
            ledger_cols = {
                "processed": zero_if_null("total"),
                "etl_started": F.isnotnull("total"),
            }
            report = joined.withColumns(ledger_cols).select(*report.columns)
        return with_liveness(
            report, as_of or datetime.now(UTC), self.settings.stale_after
        )

    def _publish_once(self, documents: DataFrame, run_id: str) -> list[date]:
        """Publish unless this run is already fully acknowledged, and return the affected days."""
        marker_path = f"{self.settings.root}/published_runs/{run_id}"
        if not filesystem.exists(self.spark, marker_path):
            attempts = self.producer.publish_documents(documents, run_id)
            # A document without elements logs nothing, but still clears that day for its feed.
            affected = attempts.select("log_date").union(
                documents.select(utc_day("received_at"))
            )
            days = collect_distinct_days(affected, "log_date")
            temp_path = f"{marker_path}.{uuid.uuid4().hex}"
            filesystem.write_file(
                self.spark, temp_path, "\n".join(map(str, days)).encode()
            )
            filesystem.rename(self.spark, temp_path, marker_path)
        content = filesystem.read_file(self.spark, marker_path).decode()
        return [date.fromisoformat(day) for day in content.split()]

    def _process(self, days: Collection[date]) -> None:
        self.consume()
        self.cleanse()
        self._refresh(days)

    def _refresh(
        self, days: Collection[date] | None, as_of: datetime | None = None
    ) -> None:
        ledger = self._ledgers.ledger(days) if self.settings.ledger_tables else None
        self.monitor.refresh(
            self.producer.log.read(days), self._records(days), ledger, as_of
        )

    def _records(self, days: Collection[date] | None) -> DataFrame:
        return filter_by_days(self.etl.read(), "ingest_date", days)

    def _landed_lines(self) -> DataFrame:
        """Stream landed payloads, with `seq` from the source position if known, else the topic."""
        source_order = F.array("origin.source_no", "origin.element_no")
        return self.consumer.read_stream().select(
            F.when(F.isnotnull("origin"), source_order)
            .otherwise(topic_order())
            .alias("seq"),
            "origin.feed_id",
            F.col("message_ts").alias("landed_at"),
            F.col("payload").alias("line"),
        )


def _to_day_list(day: date | None) -> list[date] | None:
    return None if day is None else [day]
