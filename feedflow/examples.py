"""Example runs of the date-dependent queries on sample data from 2024-02-12 to 2024-03-10.

`feedflow.queries.sql` specifies the expected results of these runs. The queries themselves have no
hard-coded dates: they evaluate as of the current time and take the days to read or overwrite as
parameters. Each example runs in a scratch folder, so it cannot modify stored data.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedflow.queries import cleansing, daily_folders, learning, monitoring, producing

_END_TIME = datetime(2024, 3, 11, tzinfo=UTC)
_LAST_WEEK_START = date(2024, 3, 4)


def backfill_daily_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the third week."""
    date_range = {"first": date(2024, 2, 26), "last": date(2024, 3, 3)}
    return daily_folders.backfill_daily_dataset(spark, data_dir, **date_range)


def etl_gated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three cleansing runs as of the end of the sample period."""
    return cleansing.etl_gated_runs(spark, data_dir, as_of=_END_TIME, runs=3)


def feed_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feeds as of the end of the sample period."""
    return monitoring.feed_overview(spark, data_dir, as_of=_END_TIME)


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week from the preceding three weeks."""
    return learning.forecast_hourly_volume(spark, data_dir, start=_LAST_WEEK_START)


def learn_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first three weeks and predict countries for the last week."""
    return learning.learn_missing_country(
        spark, data_dir, held_out_from=_LAST_WEEK_START
    )


def learn_publish_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first three weeks and score the last week's publish attempts."""
    return learning.learn_publish_failure_risk(
        spark, data_dir, held_out_from=_LAST_WEEK_START
    )


def rerun_publish_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the last day."""
    return producing.rerun_publish_day(spark, data_dir, day=date(2024, 3, 10))


def scan_daily_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partition for the leap day."""
    return daily_folders.scan_daily_partition(spark, data_dir, day=date(2024, 2, 29))


def stream_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds are streaming as of the end of the sample period."""
    return monitoring.stream_liveness(spark, data_dir, as_of=_END_TIME)
