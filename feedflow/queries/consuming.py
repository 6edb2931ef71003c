"""Jobs that process messages consumed from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.config import DEFAULT_TOPIC
from feedflow.reports.offsets import compute_hourly_lag, audit_offsets
from feedflow.sources.tables import Tables
from feedflow.storage.scratch import create_scratch_folder
from feedflow.streaming.consumer import (
    Consumer,
    EnvelopeDecoder,
    PayloadDeduplicator,
    ThroughputMeter,
)
from feedflow.streaming.customers import LiveCustomers
from feedflow.streaming.monitor import TopicProfiler


def consume_topic_to_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    folder: str | None = None,
) -> DataFrame:
    """Consume the topic and store its payloads as text, deduplicated by partition and offset.

    Payloads are not parsed at this stage, so empty and malformed ones are stored too. Null and
    non-UTF-8 values are stored separately.
    """
    consumer = Consumer(spark, folder or create_scratch_folder(spark, "landing"))
    return (
        consumer.catch_up(Tables(spark, data_dir).subscribe(topic))
        .read()
        .drop("origin")
    )


def decode_envelope(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    folder: str | None = None,
) -> DataFrame:
    """Decode the topic's messages into readable form, one row per fetch.

    A key or value that is not valid UTF-8 becomes null, and the row is flagged `undecodable`.
    """
    decoder = EnvelopeDecoder(spark, folder or create_scratch_folder(spark, "decoded"))
    return decoder.catch_up(Tables(spark, data_dir).subscribe(topic)).read()


def stream_micro_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    folder: str | None = None,
) -> DataFrame:
    """Measure consumer throughput as fetches and bytes per second, omitting idle seconds.

    Messages are bucketed by creation time, regardless of how late they are read.
    """
    meter = ThroughputMeter(spark, folder or create_scratch_folder(spark, "slices"))
    return meter.catch_up(Tables(spark, data_dir).subscribe(topic)).read()


def stream_drop_resent_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    folder: str | None = None,
) -> DataFrame:
    """Deduplicate messages resent by producers, which arrive with new offsets.

    Returns each distinct payload once per day, with the position of one message that contained it.
    """
    deduplicator = PayloadDeduplicator(
        spark, folder or create_scratch_folder(spark, "payloads")
    )
    return deduplicator.catch_up(Tables(spark, data_dir).subscribe(topic)).read()


def stream_topic_to_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    folder: str | None = None,
) -> DataFrame:
    """Cleanse messages on arrival and compute daily profiles, bypassing the landing store.

    Refetched messages are counted once. Messages without a record are stored separately and
    counted as `rejected`.
    """
    profiler = TopicProfiler(
        spark, folder or create_scratch_folder(spark, "topic-profile")
    )
    return profiler.catch_up(Tables(spark, data_dir).subscribe(topic)).read()


def stream_current_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = DEFAULT_TOPIC,
    folder: str | None = None,
) -> DataFrame:
    """Maintain the current state of each customer from the topic.

    Updates are ordered by message creation time, so late data never overwrites newer state.
    """
    customers = LiveCustomers(
        spark, folder or create_scratch_folder(spark, "customers")
    )
    return customers.catch_up(Tables(spark, data_dir).subscribe(topic)).read()


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the health of each topic partition based on the fetched messages.

    Offset gaps suggest lost messages, and refetches suggest consumer restarts. A message is
    late if it is more than 10 seconds older than a message at a lower offset.
    """
    return audit_offsets(Tables(spark, data_dir).read("topic_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per topic partition at the end of each active hour.

    `offset_lag` counts offsets, including gaps, while `waiting` counts actual messages. A message
    is consumed at its first fetch, or at its broker arrival time if the consumer's clock reports
    an earlier time.
    """
    return compute_hourly_lag(Tables(spark, data_dir).read("topic_fetches"))
