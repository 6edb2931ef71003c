"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedflow.session import default_settings, is_local_mode
from feedflow.storage.filesystem import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table has been materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Concurrent writers let a task with few output partitions skip sorting by the partition column.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return _create_managed_folder(spark, label).path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Manages a multi-step job's scratch tables, compressing and deleting them to save space.

    When used as a context manager, it deletes the intermediate tables on exit.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._purpose = spark, label
        self._folder = _create_managed_folder(spark, label)
        self._steps: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def step(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `df` for use within the `with` block, then delete the `replacing` step."""
        folder = ManagedFolder(self._spark, f"{self._folder.path}/{uuid.uuid4().hex}")
        materialized_df = self._store(df, f"{folder.path}/rows")
        self._steps[materialized_df] = folder
        if replacing in self._steps:
            self._steps.pop(replacing).remove()
        return materialized_df

    def split(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Materialize `df` like `step`, partitioned by a column to enable partition pruning."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        with default_settings(
            self._spark, _SHUFFLE_CLEANUP_SETTINGS | _CONCURRENT_WRITER_SETTINGS
        ):
            df.write.partitionBy(partition_col).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize `df` so that it stays readable until the application exits."""
        return self._store(
            df, f"{create_scratch_folder(self._spark, self._purpose)}/rows"
        )

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        with default_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            writer = df.write.option("parquet.compression.codec.zstd.level", 1)
            writer.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(
        spark, f"{_get_scratch_root(spark)}/feedflow-{label}-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
