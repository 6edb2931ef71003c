"""A date-partitioned dataset that supports soft deletes by feed and day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.columns import is_in, zero_if_null
from feedflow.operators.skew import skew_aware_join
from feedflow.operators.slices import collect_distinct_days
from feedflow.storage.merge_table import MergeTable
from feedflow.storage.partitioned import PartitionedDataset


class FeedDayDataset:
    """A dataset partitioned by day and sorted by `feed_id`, so more feeds do not mean more files.

    Clearing rewrites no data, so it cannot affect other feeds. It starts a new generation and
    writes a tombstone for each affected feed and day, which hides their older generations on read.
    Supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str,
        sort_by: tuple[str, ...] = (),
    ) -> None:
        self.path = path
        self._day, self._key = day, ["feed_id", day]
        self._rows = PartitionedDataset(
            spark,
            path,
            f"{schema}, generation bigint",
            (day,),
            sort_by=("feed_id", *sort_by),
        )
        self._cleared = MergeTable(
            spark,
            f"{path}_cleared",
            f"feed_id bigint, {day} date, since bigint",
            lambda df: df.groupBy(*self._key).agg(F.max("since").alias("since")),
            sort_by=[day],
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for `days`, or for all days, excluding soft-deleted rows."""
        df = self._rows.read_days(days)
        if self._generation():
            tombstones_df = self._cleared.read()
            tombstones_df = (
                tombstones_df
                if days is None
                else tombstones_df.filter(is_in(self._day, days))
            )
            joined_df = skew_aware_join(
                df, tombstones_df, self._key, spread_by=df.columns[0]
            )
            df = joined_df.filter(F.col("generation") >= zero_if_null("since")).select(
                *df.columns
            )
        return df.drop("generation")

    def read_stream(self) -> DataFrame:
        """Stream all rows as they are written, including any that are later soft-deleted."""
        return self._rows.read_stream(ignoreMissingFiles="true").drop("generation")

    def begin_with(self, df: DataFrame) -> None:
        """Atomically create the dataset from `df` if it does not exist yet."""
        self._rows.create(self._stamped(df))

    def append(self, df: DataFrame) -> None:
        """Append rows to the dataset."""
        self._rows.append(self._stamped(df))

    def clear(self, feed_days_df: DataFrame) -> None:
        """Soft-delete the rows for each feed and day in `feed_days_df`."""
        existing_days = self._rows.exists() and self._rows.stored_days(
            collect_distinct_days(feed_days_df, self._day)
        )
        if existing_days:
            tombstones_df = (
                feed_days_df.filter(is_in(self._day, existing_days))
                .select(*self._key)
                .distinct()
            )
            self._cleared.load(
                tombstones_df.withColumn("since", F.lit(self._generation() + 1))
            )

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite one day's partition for all feeds."""
        self._rows.replace_day(day, self._stamped(df))

    def _generation(self) -> int:
        return self._cleared.next_load()

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("generation", F.lit(self._generation()).cast("long"))
