"""Streaming version of the cleansing job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedflow.config import CLEANSE_INTERVAL
from feedflow.plans.etl import cleanse_landing_lines
from feedflow.sources.daily import daily_dataset
from feedflow.streaming.job import StreamJob


class IncrementalEtl(StreamJob):
    """Cleanses newly landed lines and appends each to the daily dataset exactly once.

    The job is stateless and needs no shuffle. The date is derived per line, so midnight rollover
    needs no special handling and late lines are written to the correct partition.
    """

    default_interval = CLEANSE_INTERVAL

    def __init__(
        self, spark: SparkSession, folder: str, seq_type: str = "bigint"
    ) -> None:
        super().__init__(spark, folder)
        self.daily = daily_dataset(
            spark, f"{folder}/daily", f"seq {seq_type}, feed_id bigint"
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Append the cleansed records as JSON lines, partitioned by processing date."""
        return self.daily.append_stream(cleanse_landing_lines(lines))

    def read(self) -> DataFrame:
        """Return the daily dataset."""
        return self.daily.read()
