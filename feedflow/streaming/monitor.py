"""Incrementally updated daily reports.

Reports are built from mergeable partial aggregates, so each batch only contributes its own. The
exact distinct id count is the one metric that is not naturally mergeable. It is made additive by
counting only the ids that are new to their group. Earlier records are never reread.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedflow.functions.columns import zero_if_null
from feedflow.functions.times import utc_day
from feedflow.operators import profile, transfer
from feedflow.operators.cleanse import cleanse_records
from feedflow.operators.slices import build_pruning_filter
from feedflow.schemas import CLEAN_RECORD_SCHEMA, COMPOSITE_SEQ_TYPE
from feedflow.session import cached
from feedflow.sources.topic import topic_order, with_message_fields
from feedflow.storage.merge_table import MergeTable
from feedflow.storage.partitioned import PartitionedDataset
from feedflow.streaming.consumer import MESSAGE_IDENTITY_SCHEMA
from feedflow.streaming.dedupe import OFFSET_KEYS, SeenKeys, SeenOffsets
from feedflow.streaming.job import StreamJob


class _LiveReport:
    """Maintains partial aggregates per group and country, and the daily report built from them.

    `group_schema` is a DDL string of the grouping columns, with the date column first.
    """

    def __init__(
        self,
        report: PartitionedDataset,
        group_schema: str,
        partial_schema: str,
        add_up: Sequence[Column],
        figures: Sequence[Column],
    ) -> None:
        self.report = report
        self._by = StructType.fromDDL(group_schema).names
        self._add_up = add_up
        self._figures = figures
        spark, path = report.spark, report.path
        self._ids = SeenKeys(spark, f"{path}_ids", f"{group_schema}, id string")
        self._tallies = MergeTable(
            spark,
            f"{path}_tallies",
            f"{group_schema}, {partial_schema}",
            self._merge,
            report.partition_by,
        )

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Idempotently merge a batch into the aggregates and rewrite the affected report days.

        Increments derived from a record must include its `id`.
        """
        with cached(increments):
            date_filter = build_pruning_filter(increments, self._by[0])
            ids = increments.filter(F.isnotnull("id")).select(*self._by, "id")
            with cached(self._ids.unseen(ids, date_filter)) as new_ids:
                id_increments = new_ids.withColumn("distinct_ids", F.lit(1))
                self._tallies.load(
                    self._merge(_union_by_name(increments, id_increments)), batch_id
                )
                self._ids.remember(new_ids, batch_id)
        affected_partials = self._tallies.read().filter(date_filter)
        self.report.replace_touched(
            affected_partials.groupBy(*self._by).agg(*self._figures)
        )

    def _merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self._by, "country").agg(*self._add_up)


class LiveMonitor(StreamJob):
    """Incrementally updates each feed's daily transfer status and customer profile."""

    _BY = ("feed_id", "report_date")

    def __init__(
        self, spark: SparkSession, folder: str, seq_type: str = "bigint"
    ) -> None:
        super().__init__(spark, folder)
        key_schema = "feed_id bigint, report_date date"
        report_schema = (
            f"{key_schema}, {transfer.TRANSFER_SCHEMA}, {profile.PROFILE_SCHEMA}"
        )
        self._live = _LiveReport(
            PartitionedDataset(
                spark, f"{folder}/report", report_schema, ("report_date",)
            ),
            "report_date date, feed_id bigint",
            f"{transfer.attempt_stats_schema(seq_type)}, {profile.partial_profile_schema(seq_type)}",
            add_up=[
                *transfer.attempt_stats_aggregates(),
                *profile.merge_partial_profile_exprs(),
            ],
            figures=[
                *transfer.transfer_status_aggregates(),
                *profile.final_profile_exprs(),
            ],
        )

    def writer(self, log: DataFrame, records: DataFrame) -> DataStreamWriter:
        """Consume the parsed log and the cleansed records."""
        log = log.withColumnRenamed("log_date", "report_date")
        records = records.withColumnRenamed("ingest_date", "report_date")
        increments = _union_by_name(
            log.select(*self._BY, *transfer.attempt_stats_columns()),
            records.select(*self._BY, "id", *profile.record_contribution()),
        )
        return increments.writeStream.foreachBatch(self._live.add)

    def read(self) -> DataFrame:
        """Return the report, with one row per feed and day."""
        return self._live.report.read()


class TopicProfiler(StreamJob):
    """Builds the daily dataset and a live daily profile directly from the topic.

    Attributes:
        daily: The cleansed records, partitioned by day.
        rejected: The messages that could not be parsed, with their offsets and raw bytes.
    """

    _BY = ("message_date",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        identity_schema = f"{MESSAGE_IDENTITY_SCHEMA}, message_date date"
        self.daily = PartitionedDataset(
            spark,
            f"{folder}/daily",
            f"{identity_schema}, {CLEAN_RECORD_SCHEMA}",
            self._BY,
            format="json",
        )
        self.rejected = PartitionedDataset(
            spark, f"{folder}/rejected", f"{identity_schema}, message_value binary"
        )
        self._seen = SeenOffsets(spark, f"{folder}/seen_offsets")
        base_schema = "message_date date, rejected bigint"
        rejected_count = zero_if_null(F.sum("rejected")).alias("rejected")
        self._live = _LiveReport(
            PartitionedDataset(
                spark,
                f"{folder}/profile",
                f"{base_schema}, {profile.PROFILE_SCHEMA}",
                self._BY,
            ),
            "message_date date",
            f"rejected bigint, {profile.partial_profile_schema(COMPOSITE_SEQ_TYPE)}",
            add_up=[rejected_count, *profile.merge_partial_profile_exprs()],
            figures=[rejected_count, *profile.final_profile_exprs()],
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Consume the topic, deduplicating by partition and offset."""
        dated_messages = messages.select(
            *OFFSET_KEYS,
            "message_ts",
            "message_value",
            utc_day("message_ts").alias("message_date"),
        )
        return dated_messages.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        """Return the profile, with one row per day."""
        return self._live.report.read()

    def _store(self, messages: DataFrame, batch_id: int) -> None:
        parsed_df = cleanse_records(
            with_message_fields(self._seen.unseen(messages))
        ).withColumn(
            "message_value", F.when(~F.col("readable"), F.col("message_value"))
        )
        with cached(parsed_df):
            valid_df = parsed_df.filter("readable").withColumn("seq", topic_order())
            rejected_df = parsed_df.filter(~F.col("readable"))
            increments = _union_by_name(
                valid_df.select(*self._BY, "id", *profile.record_contribution()),
                rejected_df.select(*self._BY, F.lit(1).alias("rejected")),
            )
            self.daily.append_once(valid_df, batch_id)
            self.rejected.append_once(rejected_df, batch_id)
            self._live.add(increments, batch_id)
            self._seen.remember(parsed_df, batch_id)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
