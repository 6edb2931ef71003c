"""File-based datasets partitioned by day, feed or month."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedflow.functions.columns import ColumnOrName, is_in
from feedflow.operators.slices import collect_distinct_days
from feedflow.session import default_settings, empty_dataframe
from feedflow.storage import filesystem

_READ_OPTIONS = {
    # Ignore non-JSON files left behind by editors and copy tools.
    "json": {"pathGlobFilter": "*.json"},
    # By default Spark also treats a carriage return as a line separator.
    "text": {"lineSep": "\n"},
}
_WRITE_OPTIONS = {
    # The default JSON timestamp format truncates to milliseconds.
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}

# Opening a file has a fixed cost, so stop AQE from coalescing small writes into too few tasks.
_MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"
}

_APPEND_MARKER_PREFIX = "_appended-"


@dataclass(frozen=True)
class PartitionedDataset:
    """A dataset under `path` with Hive-style partitioning on the `partition_by` columns.

    Batch writes are rebalanced on those columns: Spark coalesces small partitions and splits large
    ones across tasks, which limits the file count and keeps a skewed day from being a bottleneck.

    Attributes:
        schema: DDL schema, including the partition columns.
        partition_by: Partition columns. The day-based methods require the first to be a date.
        sort_by: Sort order within each file.
        rows_per_file: Maximum rows per file, or 0 for no limit.
        rebalance: Set to False if the caller repartitions the data itself.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    sort_by: tuple[ColumnOrName, ...] = ()
    rows_per_file: int = 0
    rebalance: bool = True

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether anything has been written to the dataset."""
        pattern = self._folder_of("*") if self.partition_by else self.path
        return filesystem.glob_exists(self.spark, pattern)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        return (
            self._load(self.path)
            if self.exists()
            else empty_dataframe(self.spark, self.schema)
        )

    def read_day(self, day: date) -> DataFrame:
        """Read one day's partition without listing the others; empty if it does not exist."""
        return self.read_days([day])

    def read_days(self, days: Collection[date] | None) -> DataFrame:
        """Read the partitions for `days` without listing the others, or all rows if None."""
        if days is None:
            return self.read()
        partition_paths = [self._folder_of(day) for day in self.stored_days(days)]
        if not partition_paths:
            return empty_dataframe(self.spark, self.schema)
        return self._load(partition_paths, basePath=self.path)

    def stored_days(self, days: Collection[date]) -> list[date]:
        """Return the subset of `days` that have a partition, in sorted order."""
        return [
            day
            for day in sorted(days)
            if filesystem.exists(self.spark, self._folder_of(day))
        ]

    def read_stream(self, **options: str) -> DataFrame:
        """Stream rows from existing and newly arriving files."""
        filesystem.make_folder(self.spark, self.path)
        # Micro-batches put partition columns last, even if no partitions existed at query start.
        declared_schema = StructType.fromDDL(self.schema)
        data_fields = [
            field for field in declared_schema if field.name not in self.partition_by
        ]
        schema = StructType(
            [*data_fields, *(declared_schema[name] for name in self.partition_by)]
        )
        reader = self.spark.readStream.schema(schema).format(self.format)
        reader = reader.options(**_READ_OPTIONS.get(self.format, {}), **options)
        return reader.load(self.path).select(*self.columns)

    def create(self, df: DataFrame) -> bool:
        """Create the dataset from `df` unless its path exists, and return whether it was created.

        Creation is atomic, so an interrupted run never leaves a partial dataset that looks complete.
        """
        if filesystem.exists(self.spark, self.path):
            return False
        staging = filesystem.ManagedFolder(
            self.spark, f"{self.path}-draft-{uuid.uuid4().hex}"
        )
        staging.remove_on_exit()
        self._write(df, staging.path, self.partition_by, "append")
        filesystem.rename(self.spark, staging.path, self.path)
        return True

    def append(self, df: DataFrame) -> None:
        """Append rows to the dataset."""
        self._write(df, self.path, self.partition_by, "append")

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Batch IDs must be increasing.

        The batch is written to a hidden staging folder, and its files are then moved into the
        dataset. This leaves no per-batch folders, and a retry after a failure at any point adds
        only the missing files.
        """
        last_batch_id = self.last_appended()
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        staging = None
        if not (
            staged_names := filesystem.list_committed_folders(
                self.spark, self.path, f"_batch-{batch_id}-*"
            )
        ):
            staged_names = [f"_batch-{batch_id}-{uuid.uuid4().hex}"]
            staging = filesystem.ManagedFolder(
                self.spark, f"{self.path}/{staged_names[0]}"
            )
            self._write(df, staging.path, self.partition_by, "append")
        self._move_in(f"{self.path}/{staged_names[0]}")

        marker_prefix = f"{self.path}/{_APPEND_MARKER_PREFIX}"
        if last_batch_id is None:
            filesystem.make_folder(self.spark, f"{marker_prefix}{batch_id}")
        else:
            filesystem.rename(
                self.spark,
                f"{marker_prefix}{last_batch_id}",
                f"{marker_prefix}{batch_id}",
            )
        if staging:
            staging.remove()

    def last_appended(self) -> int | None:
        """Return the ID of the last batch committed by `append_once`, or None if there is none."""
        markers = filesystem.glob_paths(
            self.spark, self.path, f"{_APPEND_MARKER_PREFIX}*"
        )
        return max(
            (int(marker.removeprefix(_APPEND_MARKER_PREFIX)) for marker in markers),
            default=None,
        )

    def append_stream(self, df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once streaming append writer. It must be the dataset's only writer."""
        writer = df.select(*self.columns).writeStream.format(self.format)
        writer = writer.options(path=self.path, **_WRITE_OPTIONS.get(self.format, {}))
        return writer.partitionBy(*self.partition_by)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire dataset with `df`."""
        self._write(df, self.path, self.partition_by, "overwrite", scope="static")

    def replace_touched(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._write(df, self.path, self.partition_by, "overwrite", scope="dynamic")

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite one day's partition with that day's rows in `df`, even if there are none."""
        day_col, *subpartition_cols = self.partition_by
        day_df = df.filter(is_in(day_col, [day]))
        self._write(
            day_df, self._folder_of(day), subpartition_cols, "overwrite", scope="static"
        )

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite the partitions for `days` in one pass, truncating any with no rows in `df`."""
        (day_col,) = self.partition_by
        df = df.filter(is_in(day_col, days))
        existing_days = set(self.stored_days(days))
        days_to_truncate = (
            existing_days - set(collect_distinct_days(df, day_col))
            if existing_days
            else set()
        )
        self.replace_touched(df)
        for day in days_to_truncate:
            self.replace_day(day, empty_dataframe(self.spark, self.schema))

    def _folder_of(self, partition_value: date | str) -> str:
        return f"{self.path}/{self.partition_by[0]}={partition_value}"

    def _move_in(self, staging_path: str) -> None:
        files = filesystem.glob_paths(
            self.spark, staging_path, "*/" * len(self.partition_by) + "part-*"
        )
        for folder in {file.rpartition("/")[0] for file in files}:
            filesystem.make_folder(self.spark, f"{self.path}/{folder}")
        for file in files:
            filesystem.rename(
                self.spark, f"{staging_path}/{file}", f"{self.path}/{file}"
            )

    def _load(self, path: str | list[str], **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).format(self.format)
        reader = reader.options(**_READ_OPTIONS.get(self.format, {}), **options)
        # Limit partition discovery to one task per core; Spark defaults to one task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        discovery_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with default_settings(self.spark, discovery_settings):
            return reader.load(path).select(*self.columns)

    def _write(
        self,
        df: DataFrame,
        path: str,
        partition_cols: Sequence[str],
        mode: str,
        scope: str = "static",
    ) -> None:
        """Write `df` to `path`, which must encode any partition columns not in `partition_cols`."""
        static_partition_cols = set(self.partition_by) - set(partition_cols)
        df = df.select(
            *(name for name in self.columns if name not in static_partition_cols)
        )
        if self.rebalance:
            df = df.hint("rebalance", *partition_cols)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = df.write.format(self.format).mode(mode).partitionBy(*partition_cols)
        writer = writer.options(
            **_WRITE_OPTIONS.get(self.format, {}), **filesystem.SUCCESS_MARKER_OPTIONS
        )
        with default_settings(df.sparkSession, _MAX_PARALLELISM_SETTINGS):
            writer.save(
                path, maxRecordsPerFile=self.rows_per_file, partitionOverwriteMode=scope
            )
