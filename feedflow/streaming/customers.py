"""Streaming jobs over customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedflow.functions.cleansing import normalize_country
from feedflow.operators.cleanse import cleanse_records
from feedflow.operators.sketches import hll_sketch
from feedflow.plans.current_customers import get_latest_per_id
from feedflow.schemas import CLEAN_RECORD_SCHEMA
from feedflow.sources.topic import with_message_fields
from feedflow.streaming.job import SummaryJob


class LiveCustomers(SummaryJob):
    """Keeps the latest message per id, ordered by event time rather than arrival time."""

    schema = f"{CLEAN_RECORD_SCHEMA}, message_ts timestamp, partition_no bigint, offset_no bigint"

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Return the latest cleansed record for each id in the batch."""
        return cleanse_records(
            self.merge(with_message_fields(batch).filter(F.col("id") != ""))
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Keep the latest message per id, breaking ties by partition and offset."""
        return get_latest_per_id(summaries, ["message_ts", "partition_no", "offset_no"])


class DistinctCountEstimator(SummaryJob):
    """Estimates daily distinct ids and countries, with two small HLL sketches per day as state."""

    schema = (
        "ingest_date date, records bigint, approx_ids bigint, approx_countries bigint"
    )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Run a stateful aggregation over raw records and store the days each batch updates."""
        country_sketch = hll_sketch(normalize_country("country"))
        estimates = records.groupBy("ingest_date").agg(
            F.count("*").alias("records"),
            F.hll_sketch_estimate(hll_sketch("id")).alias("approx_ids"),
            F.hll_sketch_estimate(country_sketch).alias("approx_countries"),
        )
        return super().writer(estimates).outputMode("update")

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Return the batch unchanged, since the streaming query has already aggregated it."""
        return batch

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Keep the latest estimate per day, which is the one with the highest record count."""
        latest_estimate = F.max(
            F.struct("records", "approx_ids", "approx_countries")
        ).alias("newest")
        return (
            summaries.groupBy("ingest_date")
            .agg(latest_estimate)
            .select("ingest_date", "newest.*")
        )
