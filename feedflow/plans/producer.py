"""Producer that publishes records to the topic and logs every attempt."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.json_text import encode_json_message
from feedflow.functions.log_lines import format_log_line
from feedflow.functions.text import null_if_empty
from feedflow.functions.times import format_publish_stamp, instant, utc_day
from feedflow.operators.skew import skew_aware_join
from feedflow.operators.slices import split_by_range
from feedflow.schemas import FAILURE, RAW_FIELDS, SUCCESS
from feedflow.sources.documents import (
    explode_elements,
    parse_documents,
    scan_json_array,
)
from feedflow.sources.publish_log import PublishLog, failed, filter_known_outcome
from feedflow.sources.topic import DeliveryResult, Topic
from feedflow.storage.feed_days import FeedDayDataset
from feedflow.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Key columns of an outbox, which has one row per publish attempt. Each row also has the record's
# `id`, the `sent_at` timestamp and the `message`, which is null if there is no sendable payload.
_ATTEMPT_KEYS = ["feed_id", "source_no", "element_no"]

_UNREADABLE_SCHEMA = "document_id bigint, feed_id bigint, verdict string, log_date date"

# Substrings of Spark error messages that indicate a job was cancelled intentionally.
_CANCELLATION_MARKERS = ("SPARK_JOB_CANCELLED", "SparkContext was shut down")


class IncompletePublish(Exception):
    """Raised when the topic rejects some of a run's writes. All `attempts` are still logged."""

    def __init__(self, run_id: str, attempts: DataFrame, refused_writes: int) -> None:
        super().__init__(
            f"{refused_writes} writes were refused; repeat run {run_id} to send them"
        )
        self.attempts = attempts


class _PublishResult(NamedTuple):
    """Result of a single publish run."""

    run_id: str
    attempts: DataFrame
    refused_writes: int

    def completed(self) -> DataFrame:
        if self.refused_writes:
            raise IncompletePublish(*self)
        return self.attempts


@dataclass(frozen=True)
class Producer:
    """Publishes to a single topic. Each publish method returns the attempts it logged.

    Attributes:
        unreadable: Dataset that records the documents that cannot be published.
        writes: Number of sequential writes that each publish run is split into.
    """

    topic: Topic
    log: PublishLog
    unreadable: FeedDayDataset
    writes: int = 1

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, topic: Topic, writes: int = 1
    ) -> Producer:
        """Create a producer that stores its log and unreadable-document report in `folder`."""
        unreadable = FeedDayDataset(
            spark, f"{folder}/unreadable_documents", _UNREADABLE_SCHEMA, "log_date"
        )
        return cls(
            topic, PublishLog(spark, f"{folder}/publish_log"), unreadable, writes
        )

    def publish_documents(
        self, documents: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Publish the elements of source documents, overwriting the log for their feeds and days.

        Raises IncompletePublish at the end if any write was rejected. Reusing the `run_id`
        resumes the run: the topic accepts only the writes it has not yet acknowledged.
        """
        elements = _parse_elements(documents)
        self.unreadable.clear(elements)
        self._report_unreadable(elements)
        result = self._send(_build_outbox(elements), run_id)
        # A resumed write keeps its original send timestamp, and therefore its original log date.
        affected_feed_days = (
            df.select("feed_id", "log_date") for df in (elements, result.attempts)
        )
        self.log.replace(reduce(DataFrame.union, affected_feed_days), result.attempts)
        return result.completed()

    def rerun_day(
        self, documents: DataFrame, day: date, run_id: str | None = None
    ) -> DataFrame:
        """Publish the documents received on `day`, overwriting that day's log for all feeds."""
        received_at = F.col("received_at")
        day_filter = (received_at >= instant(day)) & (
            received_at < instant(day + timedelta(days=1))
        )
        elements = _parse_elements(documents.filter(day_filter))
        self.unreadable.clear(self.unreadable.read([day]))
        self._report_unreadable(elements)
        result = self._send(_build_outbox(elements), run_id)
        self.log.replace_day(day, result.attempts)
        return result.completed()

    def publish_records(self, records: DataFrame) -> DataFrame:
        """Publish raw records as JSON, timestamped with `ingest_ts`, and append to the log."""
        outbox = records.select(
            "feed_id",
            F.col("seq").alias("source_no"),
            F.lit(0).alias("element_no"),
            "id",
            F.col("ingest_ts").alias("sent_at"),
            encode_json_message(RAW_FIELDS).alias("message"),
        )
        attempts = self._send(outbox).attempts
        self.log.append(attempts)
        return attempts

    def republish_failed(
        self, documents: DataFrame, sent_at: datetime | None = None
    ) -> DataFrame:
        """Resend the latest source record of each id whose last attempt failed; append to the log.

        Unlike the other methods, this returns one row per failed feed and id, with `failed_seq`,
        a `resent` flag and, for resent records, the `document_id`, `element_no` and `message`.
        """
        failed_ids = materialize(find_ids_to_retry(self.log.read()), "failed-ids")
        retry_records = skew_aware_join(
            failed_ids, _get_latest_records(documents), ["id"], "feed_id", "inner"
        )
        outbox = retry_records.withColumn(
            "sent_at", instant(sent_at or datetime.now(UTC))
        )
        attempts = self._send(materialize(outbox, "outbox")).attempts
        self.log.append(attempts)
        resent = attempts.filter(F.col("status") == SUCCESS).select(
            "feed_id",
            "id",
            F.col("source_no").alias("document_id"),
            "element_no",
            "message",
        )
        retry_results = failed_ids.join(resent, ["feed_id", "id"], "left")
        return retry_results.withColumn("resent", F.col("message").isNotNull())

    def _report_unreadable(self, elements: DataFrame) -> None:
        unreadable = elements.filter(F.col("verdict") != "ok")
        if count := unreadable.count():
            self.unreadable.append(unreadable)
            logger.warning(
                "%d documents cannot be read; see %s", count, self.unreadable.path
            )

    def _send(self, outbox: DataFrame, run_id: str | None = None) -> _PublishResult:
        """Publish an outbox. An attempt succeeds if and only if its message is acknowledged."""
        run_id = run_id or uuid.uuid4().hex
        logger.info("publishing as run %s", run_id)
        messages = outbox.select(
            F.struct(*_ATTEMPT_KEYS, "id").alias("origin"),
            F.col("sent_at").alias("message_ts"),
            F.col("message").cast("binary").alias("message_value"),
        )
        is_sendable = F.col("message_value").isNotNull()
        attempt_dfs = [_to_attempts(messages.filter(~is_sendable), FAILURE)]
        refused_writes = 0
        for batch_index, batch in enumerate(
            split_by_range(messages, "message_ts", self.writes)
        ):
            batch = batch.filter(is_sendable)
            if not (delivery := self._write(batch, f"{run_id}-{batch_index}")):
                delivery = DeliveryResult(acknowledged=batch.limit(0), refused=batch)
                refused_writes += 1
            attempt_dfs += map(_to_attempts, delivery, (SUCCESS, FAILURE))
        return _PublishResult(
            run_id,
            _to_log_entries(reduce(DataFrame.union, attempt_dfs)),
            refused_writes,
        )

    def _write(self, messages: DataFrame, write_id: str) -> DeliveryResult | None:
        """Write one batch, returning None if the topic rejects it. Other errors propagate."""
        try:
            return self.topic.send(messages, write_id)
        except AnalysisException:
            # A missing connector or an invalid option is a configuration error, not an outage.
            raise
        except (Py4JJavaError, PySparkException, OSError) as error:
            if any(marker in str(error) for marker in _CANCELLATION_MARKERS):
                raise
            # Evaluate the input with a no-op write, which raises again if the read was what failed.
            messages.write.format("noop").mode("append").save()
            logger.exception(
                "write %s was refused; its attempts are logged as failed", write_id
            )
            return None


def find_ids_to_retry(log: DataFrame) -> DataFrame:
    """Return each feed and id whose latest known outcome is a failure, with its `failed_seq`."""
    attempts = filter_known_outcome(log).filter(F.col("id").isNotNull())
    latest_seqs = attempts.groupBy("feed_id", "id").agg(
        F.max("seq").alias("last_seq"),
        F.max(F.when(failed(), F.col("seq"))).alias("failed_seq"),
    )
    return latest_seqs.filter(F.col("failed_seq") == F.col("last_seq")).drop("last_seq")


def _get_latest_records(documents: DataFrame) -> DataFrame:
    records = scan_json_array(documents, ["id"]).filter(F.col("id").isNotNull())
    version = F.struct(
        "received_at", F.col("document_id").alias("source_no"), "element_no", "message"
    )
    return (
        records.groupBy("id")
        .agg(F.max(version).alias("newest"))
        .select("id", "newest.*")
    )


def _parse_elements(documents: DataFrame) -> DataFrame:
    """Explode documents into elements, keeping one row for each document without elements."""
    elements = explode_elements(parse_documents(documents), ["id"]).drop("is_record")
    return materialize(elements, "elements").withColumn(
        "log_date", utc_day("received_at")
    )


def _to_attempts(messages: DataFrame, status: str) -> DataFrame:
    payload = F.col("message_value") if status == SUCCESS else F.lit(None)
    return messages.select(
        "origin.*",
        F.col("message_ts").alias("sent_at"),
        payload.cast("string").alias("message"),
        F.lit(status).alias("status"),
    )


def _build_outbox(elements: DataFrame) -> DataFrame:
    non_null_elements = elements.filter(F.col("element_no").isNotNull())
    return non_null_elements.withColumnsRenamed(
        {"document_id": "source_no", "received_at": "sent_at"}
    )


def _to_log_entries(attempts: DataFrame) -> DataFrame:
    log_columns = {
        "seq": F.array(F.unix_micros("sent_at"), "source_no", "element_no"),
        "log_date": utc_day("sent_at"),
        "id": null_if_empty("id"),
        "stamp": format_publish_stamp("sent_at"),
        "published_at": F.timestamp_seconds(F.unix_seconds("sent_at")),
    }
    return attempts.withColumns(log_columns).withColumn(
        "line", format_log_line("id", "status", "stamp")
    )
