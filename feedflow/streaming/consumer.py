"""Jobs that subscribe to the topic without parsing its payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedflow.config import CONSUME_INTERVAL
from feedflow.functions.columns import zero_if_null
from feedflow.functions.times import utc_day
from feedflow.session import cached
from feedflow.sources.topic import ORIGIN_TYPE, decode_envelope, decode_utf8
from feedflow.storage.partitioned import PartitionedDataset
from feedflow.streaming.dedupe import OFFSET_KEYS, SeenKeys, SeenOffsets
from feedflow.streaming.job import StreamJob, SummaryJob

MESSAGE_IDENTITY_SCHEMA = "partition_no bigint, offset_no bigint, message_ts timestamp"


class Consumer(StreamJob):
    """Writes each raw payload exactly once and quarantines null or non-UTF-8 values.

    Both outputs are partitions of the same sink, so they are committed together.

    Args:
        refetches: Whether the input can contain duplicate messages. A topic that Spark reads under
            this job's checkpoint cannot, so it needs no deduplication shuffle or offset tracking.
    """

    default_interval = CONSUME_INTERVAL

    def __init__(
        self, spark: SparkSession, folder: str, refetches: bool = True
    ) -> None:
        super().__init__(spark, folder)
        self.refetches = refetches
        schema = f"{MESSAGE_IDENTITY_SCHEMA}, origin {ORIGIN_TYPE}, payload string, raw_value binary, outcome string"
        self._store = PartitionedDataset(
            spark, f"{folder}/messages", schema, ("outcome",), rebalance=False
        )
        self._seen = SeenOffsets(spark, f"{folder}/seen_offsets")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Append messages, deduplicating by partition and offset if `refetches` is set."""
        if "origin" not in messages.columns:
            messages = messages.withColumn("origin", F.lit(None).cast(ORIGIN_TYPE))
        projected_df = messages.select(
            *OFFSET_KEYS, "message_ts", "origin", "message_value"
        )
        if self.refetches:
            return projected_df.writeStream.foreachBatch(self._land_unseen)
        return self._store.append_stream(self._sorted_out(projected_df))

    def read(self) -> DataFrame:
        """Return the landed payloads."""
        return self._landed(self._store.read())

    def read_stream(self) -> DataFrame:
        """Return the landed payloads as a streaming DataFrame."""
        return self._landed(self._store.read_stream())

    def set_aside(self) -> DataFrame:
        """Return the quarantined (null or non-UTF-8) messages with their `outcome` and raw bytes."""
        return self._store.read().filter(F.col("outcome") != "landed").drop("payload")

    def _land_unseen(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._seen.unseen(batch)) as new_messages:
            self._store.append_once(self._sorted_out(new_messages), batch_id)
            self._seen.remember(new_messages, batch_id)

    @staticmethod
    def _sorted_out(messages: DataFrame) -> DataFrame:
        outcome = F.when(F.isnotnull("payload"), "landed").when(
            F.isnull("message_value"), "null"
        )
        return messages.withColumn("payload", decode_utf8("message_value")).withColumns(
            {
                "raw_value": F.when(F.isnull("payload"), F.col("message_value")),
                "outcome": outcome.otherwise("undecodable"),
            }
        )

    @staticmethod
    def _landed(df: DataFrame) -> DataFrame:
        return df.filter(F.col("outcome") == "landed").drop("raw_value", "outcome")


class EnvelopeDecoder(StreamJob):
    """Stores every fetched message with its key and value decoded as text."""

    default_interval = CONSUME_INTERVAL

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{MESSAGE_IDENTITY_SCHEMA}, key_text string, value_text string, undecodable boolean"
        self._store = PartitionedDataset(spark, f"{folder}/messages", schema)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Append the decoded messages, including duplicates."""
        return self._store.append_stream(decode_envelope(messages))

    def read(self) -> DataFrame:
        """Return the decoded messages."""
        return self._store.read()


class PayloadDeduplicator(StreamJob):
    """Deduplicates text payloads within each day, regardless of partition and offset."""

    default_interval = CONSUME_INTERVAL

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "message_date date, payload string, partition_no bigint, offset_no bigint"
        )
        self._store = PartitionedDataset(
            spark, f"{folder}/payloads", schema, rebalance=False
        )
        self._seen = SeenKeys(
            spark, f"{folder}/seen_payloads", "message_date date, digest binary"
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Append new payloads, tracking them by SHA-256 digest rather than by full text."""
        payloads = messages.filter(
            F.is_valid_utf8(F.col("message_value").cast("string"))
        ).select(
            utc_day("message_ts").alias("message_date"),
            F.col("message_value").cast("string").alias("payload"),
            F.unhex(F.sha2("message_value", 256)).alias("digest"),
            *OFFSET_KEYS,
        )
        return payloads.writeStream.foreachBatch(self._pass_on)

    def read(self) -> DataFrame:
        """Return the deduplicated payloads written so far."""
        return self._store.read()

    def _pass_on(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._seen.unseen(batch)) as new_payloads:
            self._store.append_once(new_payloads, batch_id)
            self._seen.remember(new_payloads, batch_id)


class ThroughputMeter(SummaryJob):
    """Measures per-second topic throughput and passes each batch to an optional handler."""

    default_interval = CONSUME_INTERVAL
    schema = (
        "slice_start timestamp, fetched bigint, null_values bigint, payload_bytes bigint, "
        "largest_bytes bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        handler: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.handler = handler

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Call the handler, then store the batch's metrics. A replay calls the handler again."""
        if self.handler is None:
            super().store(batch, batch_id)
            return
        with cached(batch):
            self.handler(batch, batch_id)
            super().store(batch, batch_id)

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Aggregate message counts and sizes into one-second windows of creation time."""
        payload_bytes = zero_if_null(F.length("message_value"))
        return self.merge(
            batch.select(
                F.timestamp_seconds(F.unix_seconds("message_ts")).alias("slice_start"),
                F.lit(1).alias("fetched"),
                F.isnull("message_value").cast("int").alias("null_values"),
                payload_bytes.alias("payload_bytes"),
                payload_bytes.alias("largest_bytes"),
            )
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge the partial aggregates for each second."""
        return summaries.groupBy("slice_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("fetched", "null_values", "payload_bytes")
            ),
            F.max("largest_bytes").alias("largest_bytes"),
        )
