"""Forecasts each feed's hourly record count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.columns import floor_div, zero_if_null
from feedflow.functions.times import epoch_hour, hour_start
from feedflow.models.evaluation import save_evaluation_metrics
from feedflow.storage.scratch import materialize

HOURS_PER_WEEK = 168

# Exponential decay per week of age. Weights are scaled to integers so that their sums are exact.
_WEEKLY_DECAY = 0.9
_WEIGHT_SCALE = 1_000

# A feed's own hourly profile outweighs the global one once it has this many active hours.
_PRIOR_HOURS = 150


@dataclass(frozen=True)
class VolumeModel:
    """Models volume as a feed's weekly total times day-of-week and hour-of-day shares.

    Feeds are bursty, so a single feed's history gives noisy hourly estimates. Weekday shares are
    therefore pooled across feeds, and each feed's hourly shares are shrunk towards the global ones.

    Attributes:
        feeds: One row per `feed_id`, with its volume `per_week` and 24 shares `by_hour`.
        by_weekday: Seven shares, starting with Thursday (the weekday of 1970-01-01).
    """

    feeds: DataFrame
    by_weekday: Sequence[float]

    @classmethod
    def fit(cls, hourly: DataFrame, before_hour: int) -> VolumeModel:
        """Fit on the `records` counts per `feed_id` and `hour`. Missing hours count as 0."""
        age = before_hour - 1 - F.col("hour")
        weight = F.floor(
            _WEIGHT_SCALE * F.pow(F.lit(_WEEKLY_DECAY), floor_div(age, HOURS_PER_WEEK))
        )
        history = hourly.filter((age >= 0) & (F.col("records") > 0)).select(
            "feed_id",
            age.alias("age"),
            _weekday(F.col("hour")).alias("weekday"),
            _hour_of_day(F.col("hour")).alias("hour_of_day"),
            (F.col("records") * weight).alias("volume"),
        )
        totals = history.groupBy("weekday", "hour_of_day").sum("volume").collect()
        by_weekday = _smoothed_proportions(
            [sum(v for d, _, v in totals if d == day) for day in range(7)]
        )
        by_hour = _smoothed_proportions(
            [sum(v for _, h, v in totals if h == hour) for hour in range(24)]
        )
        return cls(_fit_feeds(history, by_hour), by_weekday)

    def expected(self, hour: Column) -> Column:
        """Return the expected record count for an `epoch_hour`. Requires the columns of `feeds`."""
        weekday_share = F.get(F.lit(list(self.by_weekday)), _weekday(hour))
        return F.col("per_week") * weekday_share * F.get("by_hour", _hour_of_day(hour))


def forecast_week(records: DataFrame, start_date: date) -> DataFrame:
    """Forecast the 168 hours from `start_date` for each known feed, using only earlier records.

    Each row has the `forecast`, the `actual` count and, as a baseline, the `week_before` count.
    """
    first_hour = (start_date - date(1970, 1, 1)).days * 24
    hourly = records.groupBy("feed_id", epoch_hour("ingest_ts").alias("hour")).agg(
        F.count("*").alias("records")
    )
    hourly = materialize(hourly, "hourly-volume")
    model = VolumeModel.fit(hourly, first_hour)

    hours = F.sequence(F.lit(first_hour), F.lit(first_hour + HOURS_PER_WEEK - 1))
    forecasts = model.feeds.withColumn("hour", F.explode(hours)).select(
        "feed_id", "hour", model.expected(F.col("hour")).alias("forecast")
    )
    hour_offset = F.col("hour") - first_hour
    observed = (
        hourly.filter(hour_offset.between(-HOURS_PER_WEEK, HOURS_PER_WEEK - 1))
        .groupBy(
            "feed_id",
            (first_hour + F.pmod(hour_offset, F.lit(HOURS_PER_WEEK))).alias("hour"),
        )
        .agg(
            F.sum(F.when(hour_offset >= 0, F.col("records"))).alias("actual"),
            F.sum(F.when(hour_offset < 0, F.col("records"))).alias("week_before"),
        )
    )
    return forecasts.join(observed, ["feed_id", "hour"], "left").select(
        "feed_id",
        hour_start(F.col("hour").cast("long")).alias("hour_start"),
        zero_if_null("actual").alias("actual"),
        "forecast",
        zero_if_null("week_before").alias("week_before"),
    )


def evaluate_forecast(forecasts: DataFrame, model_dir: str) -> dict:
    """Report the mean squared error of the forecast and of a seasonal naive (prior week) baseline."""

    def mean_squared_error(prediction_col: str) -> Column:
        return F.avg(F.pow(F.col(prediction_col) - F.col("actual"), 2))

    metrics = forecasts.agg(
        F.count("*").alias("hours"),
        mean_squared_error("forecast").alias("squared_error"),
        mean_squared_error("week_before").alias("baseline_squared_error"),
    )
    return save_evaluation_metrics(metrics, model_dir)


def _fit_feeds(history: DataFrame, global_by_hour: Sequence[float]) -> DataFrame:
    volume_by_hour = [
        zero_if_null(F.sum(F.when(F.col("hour_of_day") == hour, F.col("volume"))))
        for hour in range(24)
    ]
    feeds = history.groupBy("feed_id").agg(
        F.sum("volume").alias("volume"),
        F.array(*volume_by_hour).alias("own"),
        F.count("*").alias("active_hours"),
        F.greatest((F.max("age") + 1) / HOURS_PER_WEEK, F.lit(1)).alias("weeks"),
    )
    weighted_weeks = (1 - F.pow(F.lit(_WEEKLY_DECAY), "weeks")) / (1 - _WEEKLY_DECAY)
    feed_weight = F.col("active_hours") / (F.col("active_hours") + _PRIOR_HOURS)

    def smooth_share(hour_volume: Column, prior: Column) -> Column:
        return (
            feed_weight * F.coalesce(F.try_divide(hour_volume, "volume"), prior)
            + (1 - feed_weight) * prior
        )

    return feeds.select(
        "feed_id",
        (F.col("volume") / _WEIGHT_SCALE / weighted_weeks).alias("per_week"),
        F.zip_with("own", F.lit(list(global_by_hour)), smooth_share).alias("by_hour"),
    )


def _smoothed_proportions(volumes: Sequence[int]) -> list[float]:
    """Normalize volumes to sum to 1, with add-one smoothing so that no proportion is zero."""
    total = sum(volumes) + _WEIGHT_SCALE * len(volumes)
    return [(volume + _WEIGHT_SCALE) / total for volume in volumes]


def _weekday(hour: Column) -> Column:
    return F.pmod(floor_div(hour, 24), F.lit(7)).cast("int")


def _hour_of_day(hour: Column) -> Column:
    return F.pmod(hour, F.lit(24)).cast("int")
