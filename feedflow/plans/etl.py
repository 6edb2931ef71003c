"""The cleansing job, which loads landed JSON lines into the daily dataset."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.config import PREVIEW_ROWS
from feedflow.functions.cleansing import REPLACEMENT_ADDRESS
from feedflow.functions.text import is_blank, null_if_empty
from feedflow.functions.times import utc_day
from feedflow.operators.cleanse import cleanse_records
from feedflow.operators.ranking import top_n_per_group
from feedflow.operators.slices import collect_distinct_days
from feedflow.schemas import CLEAN_FIELDS
from feedflow.sources.records import scan_json_lines
from feedflow.storage.partitioned import PartitionedDataset
from feedflow.storage.scratch import materialize

logger = logging.getLogger(__name__)


def cleanse_landing_lines(lines: DataFrame) -> DataFrame:
    """Return one cleansed record per non-blank line, with its landing date as `ingest_date`."""
    records = cleanse_records(scan_json_lines(lines))
    return records.select(
        "seq", "feed_id", utc_day("landed_at").alias("ingest_date"), *CLEAN_FIELDS
    )


def cleanse_and_append(lines: DataFrame, daily: PartitionedDataset) -> None:
    """Cleanse landed lines and append them to the daily dataset. Empty input skips the write."""
    if not lines.filter(~is_blank("line")).isEmpty():
        daily.append(cleanse_landing_lines(lines))


def quarantine_dataset(spark: SparkSession, path: str) -> PartitionedDataset:
    """Return the dataset that stores rejected raw lines and their rejection reasons."""
    schema = "seq bigint, feed_id bigint, ingest_date date, reasons string, line string"
    return PartitionedDataset(spark, path, schema, ("ingest_date",))


def cleanse_with_quarantine(
    lines: DataFrame, daily: PartitionedDataset, quarantine: PartitionedDataset
) -> None:
    """Store the valid records of complete landed days and quarantine the invalid lines.

    Each input day's partition is overwritten in both datasets, so reruns are idempotent, and a
    line that has since been corrected is removed from quarantine.
    """
    records = cleanse_records(scan_json_lines(lines)).withColumn(
        "reasons", rejection_reasons()
    )
    validated = records.select(
        "seq",
        "feed_id",
        utc_day("landed_at").alias("ingest_date"),
        *CLEAN_FIELDS,
        "reasons",
        F.when(F.col("reasons").isNotNull(), F.col("line")).alias("line"),
    )
    validated = materialize(validated, "validated")
    days = collect_distinct_days(validated, "ingest_date")
    daily.replace_days(days, validated.filter(F.col("reasons").isNull()))
    quarantine.replace_days(days, validated.filter(F.col("reasons").isNotNull()))


def rejection_reasons() -> Column:
    """Return a cleansed record's comma-separated validation errors, or null if it is valid."""
    errors = F.concat_ws(
        ",",
        F.when(null_if_empty("id").isNull(), "no_id"),
        F.when(F.isnull("date"), "bad_date"),
        F.when(F.col("ip_address") == REPLACEMENT_ADDRESS, "bad_ip"),
    )
    return F.when(F.col("readable"), F.nullif(errors, F.lit(""))).otherwise(
        "unreadable"
    )


def preview_batches(lines: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first cleansed records of each landing file, and log the output schema.

    The limit is applied before parsing, so only the previewed lines are cleansed.
    """
    batch_keys = ["feed_id", "file_name"]
    lines = lines.filter(~is_blank("line"))
    sizes = lines.groupBy(*batch_keys).agg(F.count("*").alias("batch_records"))
    first_lines = top_n_per_group(lines, batch_keys, ["seq"], num_rows, "row_no").join(
        sizes, batch_keys
    )
    preview = cleanse_records(scan_json_lines(first_lines)).select(
        *batch_keys, "row_no", "seq", "batch_records", *CLEAN_FIELDS
    )
    logger.info("schema of the preview:\n%s", preview.schema.treeString())
    return preview
