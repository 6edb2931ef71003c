"""Producer jobs that publish to a folder-backed topic."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.config import Settings
from feedflow.functions.times import epoch_hour
from feedflow.pipeline import Pipeline
from feedflow.plans.producer import Producer
from feedflow.reports.intake import validate_documents
from feedflow.schemas import RAW_FIELDS
from feedflow.sources import documents
from feedflow.sources.publish_log import imported_seq
from feedflow.sources.tables import Tables
from feedflow.sources.topic import FolderTopic, TopicWithOutage
from feedflow.storage.scratch import create_scratch_folder


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode source documents into one row per array element, with its position and raw fields.

    `is_record` is false for non-object elements. A body that is not exactly one valid JSON array
    yields no rows, so a truncated file is never treated as complete.
    """
    records = documents.scan_json_array(
        Tables(spark, data_dir).read("source_documents")
    )
    return records.select(
        "document_id", "element_no", "feed_id", "is_record", *RAW_FIELDS
    )


def validate_source_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source document before publishing.

    `verdict` is `ok`, `missing` or `unreadable`. Readable documents also get counts of elements,
    non-object elements, missing ids and duplicate ids. `copy_of` identifies the feed's first
    document with the same body.
    """
    return validate_documents(Tables(spark, data_dir).read("source_documents"))


def publish_source_documents(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Publish the JSON objects in all source documents to the topic and write the publish log.

    Returns one attempt per array element, timestamped with its document's `received_at`.
    Non-object elements cannot be sent and are logged as failures.
    """
    producer = _create_producer(spark, folder)
    attempts = producer.publish_documents(
        Tables(spark, data_dir).read("source_documents")
    )
    return attempts.withColumnsRenamed(
        {"source_no": "document_id", "line": "log_line"}
    ).select(
        "document_id",
        "element_no",
        "feed_id",
        "log_date",
        "status",
        "message",
        "log_line",
    )


def rerun_publish_day(
    spark: SparkSession, data_dir: str, *, day: date, folder: str | None = None
) -> DataFrame:
    """Rerun the producer for one day and return all lines of the updated log.

    That day's log is overwritten for every feed with the attempts for its documents, even if there
    are none. A new store is first seeded with the existing log.
    """
    tables = Tables(spark, data_dir)
    producer = _create_producer_with_history(tables, folder)
    producer.rerun_day(tables.read("source_documents"), day)
    return producer.log.read().select("feed_id", "log_date", "line")


def publish_records_through_outage(
    spark: SparkSession,
    data_dir: str,
    *,
    outage_hour: int = 3,
    folder: str | None = None,
) -> DataFrame:
    """Publish the records while simulating a topic outage for one UTC hour each day.

    Returns one attempt per record. Unacknowledged sends are logged as failures and not retried;
    all other records are still published.
    """
    folder = folder or create_scratch_folder(spark, "producer")
    topic = TopicWithOutage(
        FolderTopic(spark, f"{folder}/topics"),
        is_down=lambda sent_at: F.pmod(epoch_hour(sent_at), F.lit(24)) == outage_hour,
    )
    producer = Producer.in_folder(spark, folder, topic)
    attempts = producer.publish_records(Tables(spark, data_dir).records())
    return attempts.select(
        F.col("source_no").alias("seq"),
        "feed_id",
        "log_date",
        "status",
        "message",
        F.col("line").alias("log_line"),
    )


def republish_failed_records(
    spark: SparkSession,
    data_dir: str,
    *,
    sent_at: datetime | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Republish the ids whose most recent attempt failed.

    The latest version of each id across all feeds' documents is sent at `sent_at` (default: now)
    and appended to the stored log, so a rerun does not resend it. A new store is first seeded with
    the existing log. Returns one row per feed and id. `resent` is false if no document has the id,
    and `failed_seq` is null if the failure was logged in this store rather than imported.
    """
    tables = Tables(spark, data_dir)
    producer = _create_producer_with_history(tables, folder)
    outcomes = producer.republish_failed(tables.read("source_documents"), sent_at)
    return outcomes.withColumn("failed_seq", imported_seq("failed_seq")).select(
        "feed_id", "id", "failed_seq", "resent", "document_id", "element_no", "message"
    )


def run_feed_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = "first",
    folder: str | None = None,
) -> DataFrame:
    """Run the full pipeline: source documents, topic, landing zone, daily folders and report.

    Returns daily transfer counts and customer profiles aggregated across all feeds. After an
    interruption or a rejected write, pass the same `folder` and `run_id` to resume the run.
    """
    settings = Settings(
        folder or create_scratch_folder(spark, "feed"), report_per_feed=False
    )
    report = Pipeline(spark, settings).run(
        Tables(spark, data_dir).read("source_documents"), run_id
    )
    return report.drop("liveness", "latest_published_at", "etl_started")


def _create_producer(spark: SparkSession, folder: str | None) -> Producer:
    folder = folder or create_scratch_folder(spark, "producer")
    return Producer.in_folder(spark, folder, FolderTopic(spark, f"{folder}/topics"))


def _create_producer_with_history(tables: Tables, folder: str | None) -> Producer:
    producer = _create_producer(tables.spark, folder)
    producer.log.import_lines(tables.read("publish_log", optional=True))
    return producer
