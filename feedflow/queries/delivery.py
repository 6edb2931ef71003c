"""Reports that track sends from the publish log through delivery and processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.config import CLEANSE_INTERVAL
from feedflow.reports import delivery
from feedflow.sources.tables import Tables
from feedflow.storage.scratch import create_scratch_folder
from feedflow.streaming.deliveries import OverdueDeliveries


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost and duplicated records: ids whose sent, delivered and processed counts differ.

    `undelivered` and `unprocessed` are the two differences across all days; either can be negative.
    """
    tables = Tables(spark, data_dir)
    return delivery.reconcile(tables.log(), tables.records(), tables.ledger())


def scan_processed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all ledger files, or an empty DataFrame if there are none.

    Columns vary between files, so the `ID` column is located from each file's header line.
    """
    return Tables(spark, data_dir).ledger().drop("file_name")


def ledger_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger files whose entries are not counted, which inflates the reported backlog."""
    return delivery.find_ledger_gaps(
        Tables(spark, data_dir).read("processed_ledger", optional=True)
    )


def etl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of successful sends minus ledger entries per feed and calendar day.

    Days without traffic are included and carry the previous total forward.
    """
    tables = Tables(spark, data_dir)
    return delivery.backlog(tables.log(), tables.ledger())


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p95 and maximum latency from send to arrival, per feed and day.

    A record is `matched` with the latest successful send of its id at or before its arrival.
    """
    tables = Tables(spark, data_dir)
    return delivery.compute_delivery_latency(tables.log(), tables.records())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each feed's records arrive, to determine when a day's data is complete."""
    return delivery.summarize_late_arrivals(Tables(spark, data_dir).records())


def stream_overdue_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    deadline: int = CLEANSE_INTERVAL,
    folder: str | None = None,
) -> DataFrame:
    """Find sends logged as successful whose record has not arrived within `deadline`.

    A send is removed from the result once its record is read, no matter how late.
    """
    tables = Tables(spark, data_dir)
    job = OverdueDeliveries(
        spark, folder or create_scratch_folder(spark, "overdue"), deadline
    )
    return job.catch_up(tables.log_stream(), tables.record_stream()).read()
