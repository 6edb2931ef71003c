"""Daily folders: cleansed records stored as JSON Lines, partitioned by processing date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.text import is_blank
from feedflow.schemas import CLEAN_RECORD_SCHEMA, TABLE_SCHEMAS
from feedflow.sources.records import with_case_insensitive_fields
from feedflow.storage.partitioned import PartitionedDataset

DAILY_FILE_KEYS = ("feed_id", "folder_date", "file_name")


def daily_dataset(
    spark: SparkSession, path: str, key_schema: str = "seq bigint, feed_id bigint"
) -> PartitionedDataset:
    """Return the cleansed records dataset at `path`. `key_schema` declares its leading columns."""
    schema = f"{key_schema}, ingest_date date, {CLEAN_RECORD_SCHEMA}"
    return PartitionedDataset(spark, path, schema, ("ingest_date",), format="json")


def daily_lines_dataset(spark: SparkSession, path: str) -> PartitionedDataset:
    """Return the dataset of unparsed daily file lines at `path`, each with its source file name."""
    return PartitionedDataset(
        spark, path, TABLE_SCHEMAS["daily_lines"], ("folder_date",)
    )


def is_data_file() -> Column:
    """Check whether `file_name` has a `.json` extension (case-sensitive)."""
    return F.col("file_name").endswith(".json")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines of the data files in daily folders."""
    return lines.filter(is_data_file() & ~is_blank("line"))


def extract_json_fields(lines: DataFrame) -> DataFrame:
    """Parse the records in daily folders, whether cleansed or copied in raw. Skip all other lines."""
    records = with_case_insensitive_fields(lines.filter(is_data_file()), "line")
    return records.filter("readable").drop("readable", "line")
