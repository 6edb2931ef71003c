"""Batch and streaming readers for a feed's Parquet input tables, defined in `TABLE_SCHEMAS`."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.config import DEFAULT_TOPIC
from feedflow.functions.times import utc_day
from feedflow.operators.cleanse import cleanse_records
from feedflow.operators.slices import filter_by_days
from feedflow.schemas import TABLE_SCHEMAS
from feedflow.session import empty_dataframe
from feedflow.sources.daily import extract_json_fields
from feedflow.sources.ledger import scan_processed_ledger
from feedflow.sources.publish_log import scan_publish_log
from feedflow.storage import filesystem

# Approximate micro-batch size per core when a stream works through a large backlog.
_MAX_BATCH_BYTES_PER_CORE = 256 << 20


def to_raw_records(customer_records_df: DataFrame) -> DataFrame:
    """Map `customer_records` columns to the eight raw field names and add `ingest_date`."""
    renamed_df = customer_records_df.withColumnRenamed("date_text", "date")
    return renamed_df.withColumn("ingest_date", utc_day("ingest_ts"))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files at `path` in size-limited micro-batches."""
    max_batch_bytes = _MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


@dataclass(frozen=True)
class Tables:
    """Reader for tables stored at `<folder>/<name>.parquet`, each a single file or a folder."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str, optional: bool = False) -> DataFrame:
        """Read a table with its declared schema. Raises if it is missing, unless `optional`."""
        if optional and not filesystem.exists(self.spark, self.path(table_name)):
            return empty_dataframe(self.spark, TABLE_SCHEMAS[table_name])
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str, optional: bool = False) -> DataFrame:
        """Read a table as a file stream. An `optional` table does not need to exist yet."""
        path = self.path(table_name)
        if optional or filesystem.is_file(self.spark, path):
            # File streams require an existing folder or a glob, so convert the path to a glob.
            path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path[:-1]) + f"[{path[-1]}]"
        return read_parquet_stream(self.spark, path, TABLE_SCHEMAS[table_name])

    def records(self) -> DataFrame:
        """Read the raw customer records."""
        return to_raw_records(self.read("customer_records"))

    def cleansed_records(self) -> DataFrame:
        """Read and cleanse the customer records."""
        return cleanse_records(self.records())

    def log(self, optional: bool = False) -> DataFrame:
        """Read and parse the publish attempts."""
        return scan_publish_log(self.read("publish_log", optional))

    def ledger(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the ledger entries for `days`, or for all days. The table is always optional."""
        lines_df = self.read("processed_ledger", optional=True)
        return scan_processed_ledger(filter_by_days(lines_df, "ledger_date", days))

    def stored_records(self, optional: bool = False) -> DataFrame:
        """Read the records in the daily folders, leaving their values as stored."""
        return extract_json_fields(self.read("daily_lines", optional))

    def record_stream(self) -> DataFrame:
        """Stream the raw customer records."""
        return to_raw_records(self.stream("customer_records"))

    def log_stream(self) -> DataFrame:
        """Stream the parsed publish attempts."""
        return scan_publish_log(self.stream("publish_log"))

    def subscribe(self, topic: str = DEFAULT_TOPIC) -> DataFrame:
        """Stream the fetched messages for one topic."""
        return self.stream("topic_messages").filter(F.col("topic") == topic)
