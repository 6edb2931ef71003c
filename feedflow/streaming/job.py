"""Base classes and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedflow.config import MONITOR_INTERVAL, PREVIEW_ROWS
from feedflow.session import changed_settings, is_local_mode, get_shuffle_partitions
from feedflow.storage.merge_table import MergeTable


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output under one folder.

    Starting a job on a previously used folder resumes from its checkpoint.
    """

    default_interval: ClassVar[int] = MONITOR_INTERVAL

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    def start(self, *streams: DataFrame, every: int | None = None) -> StreamingQuery:
        """Start the query with a processing-time trigger of `every` seconds, or the job's default."""
        interval_seconds = self.default_interval if every is None else every
        return self._start(
            self.writer(*streams).trigger(processingTime=f"{interval_seconds} seconds")
        )

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all currently available input, then stop."""
        self._start(self.writer(*streams).trigger(availableNow=True)).awaitTermination()
        return self

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(self._batch_partitions())
        }
        # A query copies the session's settings when it starts.
        with changed_settings(self.spark, shuffle_settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def _batch_partitions(self) -> int:
        """Return the shuffle partition count, capped at the number of cores in local mode.

        The cap limits small files, since each partition can write one file per batch.
        """
        configured_partitions = get_shuffle_partitions(self.spark)
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            min(configured_partitions, num_cores)
            if is_local_mode(self.spark)
            else configured_partitions
        )


class SummaryJob(StreamJob):
    """A job that aggregates each batch into a summary and merges it into a stored table.

    Spark's windowed state must either drop late rows or retain every window indefinitely. Merging
    into a table avoids both: a late row updates its window whenever it arrives.
    """

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = MergeTable(spark, f"{folder}/table", self.schema, self.merge)

    @abstractmethod
    def summarise(self, batch: DataFrame) -> DataFrame:
        """Aggregate a batch into rows matching `schema`."""

    @abstractmethod
    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge the summaries of multiple batches into one."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Pass each batch to `store`."""
        return stream.writeStream.foreachBatch(self.store)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. This is idempotent if the batch is replayed on restart."""
        self.table.load(self.summarise(batch), batch_id)

    def read(self) -> DataFrame:
        """Return the merged summaries."""
        return self.table.read()


class BatchPreview(StreamJob):
    """Prints the schema and first rows of each batch, without reading the rest."""

    def __init__(self, spark: SparkSession, folder: str, title: str) -> None:
        super().__init__(spark, folder)
        self.title = title

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Print a preview of each batch."""
        return stream.writeStream.foreachBatch(self._show)

    def _show(self, batch: DataFrame, batch_id: int) -> None:
        print(f"{self.title}, batch {batch_id}")
        batch.printSchema()
        batch.show(PREVIEW_ROWS, truncate=80)
