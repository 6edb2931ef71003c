"""Message transports for producers and consumers: Kafka, or a file-based topic with no broker."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.config import DEFAULT_TOPIC
from feedflow.schemas import RAW_FIELDS, TABLE_SCHEMAS
from feedflow.sources.records import with_record_fields
from feedflow.storage import filesystem

# Message provenance, sent as separate metadata so that the payload contains only the record.
ORIGIN_TYPE = "struct<feed_id: bigint, source_no: bigint, element_no: int, id: string>"
ENVELOPE_SCHEMA = f"{TABLE_SCHEMAS['topic_messages']}, origin {ORIGIN_TYPE}"

_ORIGIN_HEADER = "origin"
_TIME_HEADER = "sent_at_micros"
_MESSAGE_COLUMNS = ("origin", "message_ts", "message_value")

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


class DeliveryResult(NamedTuple):
    """The messages from one write, split into acknowledged and rejected."""

    acknowledged: DataFrame
    refused: DataFrame


class Topic(Protocol):
    """Transport interface used by producers and consumers."""

    def send(self, messages_df: DataFrame, write_id: str) -> DeliveryResult:
        """Publish keyless messages with the columns `origin`, `message_ts` and `message_value`.

        Raises if the write as a whole fails. Transports that support idempotent writes ignore a
        repeated `write_id`.
        """

    def subscribe(self) -> DataFrame:
        """Stream the topic's messages from the beginning as `ENVELOPE_SCHEMA` rows."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    Attributes:
        receipts: Folder of markers for acknowledged writes, so that a resumed run can skip them.
    """

    spark: SparkSession
    brokers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    receipts: str | None = None

    def send(self, messages_df: DataFrame, write_id: str) -> DeliveryResult:
        """Publish the messages, blocking until the brokers have acknowledged all of them."""
        receipt_path = self.receipts and f"{self.receipts}/{write_id}"
        if not (receipt_path and filesystem.exists(self.spark, receipt_path)):
            options = {
                "kafka.bootstrap.servers": self.brokers,
                "kafka.acks": "all",
                **self.options,
            }
            to_kafka(messages_df).write.format("kafka").options(
                topic=self.name, **options
            ).save()
            if receipt_path:
                filesystem.make_folder(self.spark, receipt_path)
        return DeliveryResult(messages_df, refused=messages_df.limit(0))

    def subscribe(self) -> DataFrame:
        """Stream the topic from the earliest offsets, or resume from the query's checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic under `root`, with one segment per write. One producer at a time."""

    spark: SparkSession
    root: str
    name: str = DEFAULT_TOPIC

    @property
    def path(self) -> str:
        """The folder that holds this topic's segments."""
        return f"{self.root}/{self.name}"

    def send(self, messages_df: DataFrame, write_id: str) -> DeliveryResult:
        """Write a segment unless one exists for `write_id`, and return that segment's messages."""
        if not re.fullmatch(r"[\w.-]+", write_id):
            raise ValueError(f"{write_id!r} cannot be part of a folder's name")
        segments = filesystem.list_committed_folders(self.spark, self.path, "segment-*")
        segment = next(
            (name for name in segments if name.split("-", 2)[2] == write_id), None
        )
        if segment is None:
            segment = f"segment-{len(segments):08d}-{write_id}"
            self._add_segment(
                segment, self._envelopes(messages_df, len(segments) << _ROW_BITS)
            )
        segment_df = self.spark.read.schema(ENVELOPE_SCHEMA).parquet(
            f"{self.path}/{segment}"
        )
        return DeliveryResult(
            segment_df.select(*_MESSAGE_COLUMNS), refused=messages_df.limit(0)
        )

    def subscribe(self) -> DataFrame:
        """Stream messages from the committed segments."""
        filesystem.make_folder(self.spark, self.path)
        return self.spark.readStream.schema(ENVELOPE_SCHEMA).parquet(
            f"{self.path}/segment-*"
        )

    def _add_segment(self, name: str, envelopes_df: DataFrame) -> None:
        """Write to a staging folder and rename it, so that consumers never see a partial write."""
        staging = filesystem.ManagedFolder(
            self.spark, f"{self.path}/draft-{uuid.uuid4().hex}"
        )
        try:
            envelopes_df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).mode(
                "append"
            ).parquet(staging.path)
        except Exception:
            staging.remove()
            raise
        filesystem.rename(self.spark, staging.path, f"{self.path}/{name}")

    def _envelopes(self, messages_df: DataFrame, base_offset: int) -> DataFrame:
        """Build envelopes, mapping each Spark partition to a topic partition to avoid a shuffle."""
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        return messages_df.select(
            (row_index + base_offset).alias("offset_no"),
            F.spark_partition_id().cast("long").alias("partition_no"),
            F.lit(self.name).alias("topic"),
            F.lit(0).alias("timestamp_type"),
            F.lit(None).cast("binary").alias("message_key"),
            *_MESSAGE_COLUMNS,
        )


@dataclass(frozen=True)
class TopicWithOutage:
    """A topic that simulates an outage by rejecting messages whose timestamp matches `is_down`."""

    topic: Topic
    is_down: Callable[[Column], Column]

    def send(self, messages_df: DataFrame, write_id: str) -> DeliveryResult:
        """Reject messages sent during the outage and forward the rest."""
        is_down = self.is_down(F.col("message_ts"))
        result = self.topic.send(messages_df.filter(~is_down), write_id)
        return result._replace(
            refused=result.refused.unionByName(messages_df.filter(is_down))
        )

    def subscribe(self) -> DataFrame:
        """Subscribe to the wrapped topic. The outage does not affect consumers."""
        return self.topic.subscribe()


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, with their origin and timestamp as headers.

    The sink cannot set the Kafka record timestamp, which would reflect the write time instead.
    """
    header_values = {
        _ORIGIN_HEADER: F.to_json("origin"),
        _TIME_HEADER: F.unix_micros("message_ts"),
    }
    headers = (
        F.struct(
            F.lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for key, value in header_values.items()
    )
    payload = F.col("message_value").alias("value")
    return messages_df.select(payload, F.array(*headers).alias("headers"))


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to envelopes.

    Messages from other producers have a null origin and use the Kafka record timestamp.
    """

    def get_header(key: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == key)
        return F.get(matches, 0)["value"].cast("string")

    sent_at = F.timestamp_micros(get_header(_TIME_HEADER).try_cast("long"))
    return kafka_df.select(
        F.col("offset").alias("offset_no"),
        F.col("partition").cast("long").alias("partition_no"),
        "topic",
        F.coalesce(sent_at, "timestamp").alias("message_ts"),
        F.when(sent_at.isNull(), F.col("timestampType"))
        .otherwise(0)
        .alias("timestamp_type"),
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
        F.from_json(get_header(_ORIGIN_HEADER), ORIGIN_TYPE).alias("origin"),
    )


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col(binary_col).cast("string"))


def decode_envelope(messages_df: DataFrame) -> DataFrame:
    """Add `key_text`, `value_text` and an `undecodable` flag for invalid UTF-8 in either."""
    decoded_df = messages_df.withColumns(
        {
            "key_text": decode_utf8("message_key"),
            "value_text": decode_utf8("message_value"),
        }
    )
    is_invalid_key = F.col("message_key").isNotNull() & F.col("key_text").isNull()
    is_invalid_value = F.col("message_value").isNotNull() & F.col("value_text").isNull()
    return decoded_df.withColumn("undecodable", is_invalid_key | is_invalid_value)


def with_message_fields(
    messages_df: DataFrame, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Extract raw fields from each payload and add a `readable` flag for valid records."""
    decoded_df = messages_df.withColumn("_payload", decode_utf8("message_value"))
    return with_record_fields(decoded_df, "_payload", fields).drop("_payload")


def topic_order() -> Column:
    """Return a `seq` sort key that orders messages by creation time, partition and offset."""
    return F.array(F.unix_micros("message_ts"), "partition_no", "offset_no")
