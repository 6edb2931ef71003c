"""Jobs that train models on historical data. Holdout metrics are logged and saved with them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.times import instant
from feedflow.models.anomalies import detect_hourly_anomalies
from feedflow.models.country import CountryModel
from feedflow.models.failure_risk import FailureRiskModel
from feedflow.models.volume import evaluate_forecast, forecast_week
from feedflow.sources.tables import Tables
from feedflow.storage.scratch import materialize, create_scratch_folder


def learn_missing_country(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date,
    folder: str | None = None,
) -> DataFrame:
    """Predict a country, with a confidence score, for each record from `held_out_from` onward.

    The model is trained on earlier records using only IP address and email features. Predictions
    can be used to impute a missing `country` or flag a suspicious one.
    """
    records = Tables(spark, data_dir).records()
    is_holdout = F.col("ingest_ts") >= instant(held_out_from)
    model = CountryModel(spark, folder or create_scratch_folder(spark, "country-model"))
    model.train(records.filter(~is_holdout))
    columns = ("seq", "country", "predicted_country", "confidence")
    predictions = materialize(
        model.predict(records.filter(is_holdout)).select(*columns), "scored"
    )
    model.evaluate(predictions)
    return predictions


def learn_publish_failure_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: date,
    folder: str | None = None,
) -> DataFrame:
    """Predict the failure probability of each publish attempt from `held_out_from` onward.

    The model is trained on earlier logs and uses only information available before each attempt.
    A producer can back off while `risk` is high.
    """
    log = Tables(spark, data_dir).log()
    is_holdout = F.col("log_date") >= held_out_from
    model = FailureRiskModel(
        spark, folder or create_scratch_folder(spark, "risk-model")
    )
    model.train(log.filter(~is_holdout))
    predictions = materialize(
        model.predict(log).filter(is_holdout).drop("log_date"), "scored"
    )
    model.evaluate(predictions)
    return predictions


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, *, start: date, folder: str | None = None
) -> DataFrame:
    """Return forecast and actual record counts per feed for the 168 hours from `start`.

    The forecast uses only records before `start`.
    """
    forecasts = forecast_week(Tables(spark, data_dir).records(), start)
    evaluate_forecast(forecasts, folder or create_scratch_folder(spark, "forecast"))
    return forecasts.drop("week_before")


def detect_feed_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 4.0
) -> DataFrame:
    """Detect hours in which a feed had no traffic or a spike in volume, failures or errors.

    Returns the `metric`, its `observed` and `expected` values and a `score`. A null `feed_id`
    denotes the aggregate across all feeds.
    """
    tables = Tables(spark, data_dir)
    return detect_hourly_anomalies(tables.log(), tables.records(), threshold)
