"""Batch and streaming monitoring reports."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedflow.config import STALE_THRESHOLD
from feedflow.operators.cleanse import cleanse_records
from feedflow.operators.profile import compute_customer_profile
from feedflow.operators.transfer import compute_transfer_status
from feedflow.plans.monitor import (
    Monitor,
    compute_report_metrics,
    aggregate_report_inputs,
    with_liveness,
)
from feedflow.sources.daily import extract_json_fields
from feedflow.sources.publish_log import scan_publish_log
from feedflow.sources.tables import Tables, to_raw_records
from feedflow.storage.scratch import create_scratch_folder
from feedflow.streaming.dashboard import DashboardSeries
from feedflow.streaming.monitor import LiveMonitor
from feedflow.streaming.publishing import LivenessTracker
from feedflow.streaming.replay import arrivals


def customer_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily customer counts, distinct country counts and a gender breakdown.

    Also includes the most and least frequent country, with ties broken by earliest
    arrival.
    """
    return compute_customer_profile(
        Tables(spark, data_dir).cleansed_records(), ["ingest_date"]
    )


def transfer_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publish log metrics and delivered record counts per feed and day.

    `published` counts log lines with an id. `latest_published_at` comes from the last line with a
    valid timestamp.
    """
    tables = Tables(spark, data_dir)
    log = tables.log().withColumnRenamed("log_date", "report_date")
    records = tables.records().withColumnRenamed("ingest_date", "report_date")
    return compute_transfer_status(log, records, ["feed_id", "report_date"])


def monitor_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    stale_after: int = STALE_THRESHOLD,
    folder: str | None = None,
) -> DataFrame:
    """Persist and return liveness, transfer status and customer profile per feed and day.

    Reads the log, the ledger and the daily folders, any of which may be missing. Liveness is
    evaluated at `as_of`, which defaults to the end of each day.
    """
    tables = Tables(spark, data_dir)
    records = tables.stored_records(optional=True).withColumnRenamed(
        "folder_date", "ingest_date"
    )
    monitor = Monitor(
        spark, folder or create_scratch_folder(spark, "monitor"), stale_after
    )
    monitor.refresh(tables.log(optional=True), records, tables.ledger(), as_of)
    return monitor.report.read()


def feed_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    stale_after: int = STALE_THRESHOLD,
) -> DataFrame:
    """Return one row per feed with all-time metrics and liveness at `as_of` (default: now)."""
    tables = Tables(spark, data_dir)
    as_of = as_of or datetime.now(UTC)
    aggregates = aggregate_report_inputs(
        tables.log(), tables.cleansed_records(), tables.ledger(), ["feed_id"]
    )
    return with_liveness(
        compute_report_metrics(aggregates, ["feed_id"]), as_of, stale_after
    )


def stream_monitor_metrics(
    spark: SparkSession, data_dir: str, *, batches: int = 3, folder: str | None = None
) -> DataFrame:
    """Incrementally update the transfer status and customer profile per feed and day.

    With a `folder`, processes only files added since the last run in that folder. Otherwise,
    replays the tables in `batches` batches. Each batch overwrites only the affected days.
    """
    monitor = LiveMonitor(spark, folder or create_scratch_folder(spark, "live-monitor"))
    table_names = ["publish_log", "customer_records"]
    num_batches = None if folder else batches
    for lines, records in arrivals(Tables(spark, data_dir), table_names, num_batches):
        monitor.catch_up(
            scan_publish_log(lines), cleanse_records(to_raw_records(records))
        )
    return monitor.read()


def stream_dashboard_series(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    ledger_tables: str | None = None,
    batches: int = 3,
    folder: str | None = None,
) -> DataFrame:
    """Incrementally update each feed's daily `status`, `country` and `processed` id counts.

    Streams the log, the daily folders and an optional ledger, read from the `ledger_tables` folder
    if given. `folder` and `batches` behave as in `stream_monitor_metrics`. Returns the stored
    dashboard series for `day`, or for all days by default.
    """
    dashboard = DashboardSeries(
        spark, folder or create_scratch_folder(spark, "dashboard")
    )
    tables = Tables(spark, data_dir)
    ledger_source = Tables(spark, ledger_tables or data_dir)
    num_batches = None if folder else batches
    for (log, daily_lines), (ledger,) in zip(
        arrivals(tables, ["publish_log", "daily_lines"], num_batches),
        arrivals(ledger_source, ["processed_ledger"], num_batches, optional=True),
    ):
        records = extract_json_fields(daily_lines).withColumnRenamed(
            "folder_date", "ingest_date"
        )
        dashboard.catch_up(scan_publish_log(log), records, ledger)
    return dashboard.read(day)


def stream_liveness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    stale_after: int = STALE_THRESHOLD,
    folder: str | None = None,
) -> DataFrame:
    """Return each feed's liveness at `as_of` (default: now), based on its last logged attempt.

    A feed is stale after more than `stale_after` seconds, or if no line has a valid timestamp.
    """
    # Keep blank lines so that a feed whose log contains nothing else is still reported.
    log = scan_publish_log(
        Tables(spark, data_dir).stream("publish_log"), keep_blank=True
    )
    tracker = LivenessTracker(spark, folder or create_scratch_folder(spark, "liveness"))
    return tracker.catch_up(log).liveness(as_of or datetime.now(UTC), stale_after)
