"""Repair of manually edited daily files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators.cleanse import cleanse_records
from feedflow.operators.slices import collect_distinct_days
from feedflow.schemas import CLEAN_RECORD_SCHEMA
from feedflow.sources.daily import filter_data_lines, daily_lines_dataset
from feedflow.sources.records import with_leading_objects, with_member_fields
from feedflow.storage.partitioned import PartitionedDataset
from feedflow.storage.scratch import materialize


class DailyRepair:
    """Rewrites daily files under `folder` with a consistent, cleansed schema.

    Attributes:
        repaired: One cleansed JSON object per line, partitioned by day.
        set_aside: Lines that could not be fully parsed, stored unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.repaired = PartitionedDataset(
            spark,
            f"{folder}/repaired",
            f"seq bigint, object_no int, feed_id bigint, folder_date date, {CLEAN_RECORD_SCHEMA}",
            ("folder_date",),
            format="json",
        )
        self.set_aside = daily_lines_dataset(spark, f"{folder}/set_aside")

    def run(self, lines: DataFrame) -> None:
        """Split concatenated records and cleanse raw ones, overwriting the days in `lines`."""
        parsed = with_leading_objects(filter_data_lines(lines))
        parsed = materialize(
            parsed.withColumn("line", F.when(~F.col("read_to_end"), F.col("line"))),
            "objects",
        )
        objects = parsed.select(
            "*", F.posexplode("objects").alias("object_no", "members")
        )
        records = cleanse_records(
            with_member_fields(objects, "members"), keep_iso_dates=True
        )

        days = collect_distinct_days(parsed, "folder_date")
        self.repaired.replace_days(days, records)
        self.set_aside.replace_days(days, parsed.filter(~F.col("read_to_end")))
