"""Spark session helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(app_name: str = "feedflow") -> SparkSession:
    """Get or create the session for a CLI run. Resource sizing is left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs locally rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer can prove is empty."""
    row = F.lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).filter(F.lit(False)).select(row).select("row.*")


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like `changed_settings`, but only apply the settings that the user has not set."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return changed_settings(spark, defaults)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across actions and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
