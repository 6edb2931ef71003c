"""Test model quality on held-out data and check for target leakage.

All customer records and malformed inputs in these tests are synthetic.
"""

import math
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedflow import examples
from feedflow.models.anomalies import detect_hourly_anomalies
from feedflow.models.country import CountryModel
from feedflow.models.failure_risk import FailureRiskModel
from feedflow.models.volume import evaluate_forecast, forecast_week
from feedflow.queries import learning
from feedflow.sources.tables import Tables
from tests.support import (
    DAY,
    DAY_1,
    at,
    make_attempt,
    make_log_df,
    make_record,
    make_records_df,
    collect_sorted_rows,
)

HOUR = 3_600
HELD_OUT_FROM = datetime(2024, 3, 4, tzinfo=UTC)


@pytest.fixture
def large_folder(supplied_tables):
    return str(supplied_tables / "sf0.1")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_country_accuracy_beats_majority_baseline_by_30_points(
    spark, supplied_tables, scale
):
    scored_df = examples.learn_missing_country(spark, str(supplied_tables / scale))
    labelled = [
        row
        for row in collect_sorted_rows(scored_df, "country", "predicted_country")
        if row[0]
    ]
    majority_count = max(Counter(label for label, _ in labelled).values())
    correct_count = sum(label == predicted for label, predicted in labelled)
    assert correct_count >= majority_count + 0.3 * len(labelled)


def test_country_model_uses_best_feature_or_falls_back_to_majority_class(
    spark, tmp_path
):
    train_records = [
        make_record(n, ip_address=f"10.1.0.{n}", country="PERU") for n in range(3)
    ]
    train_records += [make_record(n, country=f"Land {n % 5}") for n in range(10)]
    train_records += [
        make_record(0, email="ada@mail.example", country="togo"),
        make_record(0, country=""),
    ]
    CountryModel(spark, str(tmp_path)).train(make_records_df(spark, train_records))

    model = CountryModel(spark, str(tmp_path))
    test_records = [
        make_record(1, ip_address=" 10.1.9", country="Peru"),
        make_record(2, email="ADA@mail.example", ip_address="::1", country="Togo"),
        make_record(3, country=""),
    ]
    scored_df = model.predict(make_records_df(spark, test_records))
    assert collect_sorted_rows(
        scored_df, "seq", "country", "predicted_country", "confidence"
    ) == [
        (1, "Peru", "Peru", 0.75),
        (2, "Togo", "Togo", 0.5),
        (3, None, "Peru", 0.2),
    ]
    assert model.evaluate(scored_df) == {
        "labelled": 2,
        "accuracy": 1.0,
        "baseline_accuracy": 0.5,
    }


def test_models_return_defaults_without_labelled_training_data(spark, tmp_path):
    country_model = CountryModel(spark, str(tmp_path))
    risk_model = FailureRiskModel(spark, str(tmp_path))
    country_model.train(make_records_df(spark, [make_record(1)]))
    scored_df = country_model.predict(make_records_df(spark, [make_record(2)]))
    assert collect_sorted_rows(scored_df, "predicted_country", "confidence") == [
        (None, None)
    ]
    risk_model.train(make_log_df(spark, []))
    assert collect_sorted_rows(
        risk_model.predict(make_log_df(spark, [make_attempt(1, 0)])), "risk"
    ) == [(0.5,)]


def compute_auc(scored_df):
    risk_counts = Counter(collect_sorted_rows(scored_df, "failed", "risk"))
    failures = {risk: count for (failed, risk), count in risk_counts.items() if failed}
    successes = {
        risk: count for (failed, risk), count in risk_counts.items() if not failed
    }
    concordant_pairs = sum(
        failures[pos_score]
        * successes[neg_score]
        * ((pos_score > neg_score) + (pos_score == neg_score) / 2)
        for pos_score in failures
        for neg_score in successes
    )
    return concordant_pairs / (sum(failures.values()) * sum(successes.values()))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failure_risk_meets_minimum_auc(spark, supplied_tables, scale):
    scored_df = examples.learn_publish_failure_risk(spark, str(supplied_tables / scale))
    assert compute_auc(scored_df) >= 0.7


def test_failure_risk_does_not_leak_current_or_future_outcomes(
    spark, tmp_path, dense_sampling
):
    statuses = ["FAILURE" if n % 20 < 4 else "SUCCESS" for n in range(200)]
    model = FailureRiskModel(spark, str(tmp_path))

    def build_log(outcomes):
        return make_log_df(
            spark, [make_attempt(n, 4 * n, status) for n, status in enumerate(outcomes)]
        )

    model.train(build_log(statuses))
    scored_df = model.predict(build_log(statuses))
    altered_df = model.predict(build_log(statuses[:110] + ["FAILURE"] * 90))
    assert (
        collect_sorted_rows(altered_df, "seq", "risk")[:111]
        == collect_sorted_rows(scored_df, "seq", "risk")[:111]
    )
    assert model.evaluate(scored_df)["auc"] == pytest.approx(compute_auc(scored_df))


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, large_folder):
    arrivals = collect_sorted_rows(
        Tables(spark, large_folder).records(), "feed_id", "ingest_ts"
    )
    counts = Counter(
        (feed, ts.replace(minute=0, second=0, microsecond=0)) for feed, ts in arrivals
    )
    rows = collect_sorted_rows(examples.forecast_hourly_volume(spark, large_folder))
    feeds = {feed for feed, hour in counts if hour < HELD_OUT_FROM}
    assert len(rows) == 168 * len(feeds)
    assert all(actual == counts[feed, hour] for feed, hour, actual, _ in rows)

    week = timedelta(days=7)
    seasonal_naive_sse = sum(
        (counts[feed, hour - week] - actual) ** 2 for feed, hour, actual, _ in rows
    )
    assert (
        sum((forecast - actual) ** 2 for *_, actual, forecast in rows)
        <= 0.8 * seasonal_naive_sse
    )

    actuals, forecasts = Counter(), Counter()
    for _, hour, actual, forecast in rows:
        actuals[hour] += actual
        forecasts[hour] += forecast
    mean = sum(count for (_, hour), count in counts.items() if hour < HELD_OUT_FROM) / (
        3 * 168
    )
    mean_baseline_sse = sum((mean - actual) ** 2 for actual in actuals.values())
    assert (
        sum((forecasts[hour] - actuals[hour]) ** 2 for hour in actuals)
        <= 0.95 * mean_baseline_sse
    )


def test_forecast_captures_seasonality_and_ignores_future_records(spark, tmp_path):
    morning_records = [
        make_record(0, 9 * HOUR - day * DAY) for day in range(1, 15) for _ in range(50)
    ]
    old_record = make_record(0, -5_000 * DAY, feed_id=2)
    forecast_df = forecast_week(
        make_records_df(spark, [*morning_records, old_record]), DAY_1
    )
    for feed, hour, forecast in collect_sorted_rows(
        forecast_df, "feed_id", "hour_start", "forecast"
    ):
        assert forecast == pytest.approx(
            50 if (feed, hour.hour) == (1, 9) else 0, abs=3
        )

    future_records = [make_record(0, 0), make_record(0, 5 * HOUR, feed_id=3)]
    with_future_df = forecast_week(
        make_records_df(spark, [*morning_records, old_record, *future_records]), DAY_1
    )
    assert collect_sorted_rows(with_future_df.drop("actual")) == collect_sorted_rows(
        forecast_df.drop("actual")
    )
    assert evaluate_forecast(with_future_df, str(tmp_path))["hours"] == 2 * 168


def test_only_injected_anomalies_are_flagged(spark):
    rng, records, lines = random.Random(5), [], []
    volume_overrides = {30: 0, 60: 160}
    for hour in range(14 * 24):
        for n in range(volume_overrides.get(hour, rng.randint(36, 44))):
            is_failure = rng.random() < (0.7 if hour == 90 else 0.04)
            ip_address = (
                "unknown"
                if rng.random() < (0.9 if hour == 120 else 0.05)
                else "10.1.2.3"
            )
            lines.append(
                make_attempt(0, hour * HOUR + n, "FAILURE" if is_failure else "SUCCESS")
            )
            records.append(
                make_record(
                    0, hour * HOUR + n, date_text="1/2/2020", ip_address=ip_address
                )
            )
    anomalies_df = detect_hourly_anomalies(
        make_log_df(spark, lines), make_records_df(spark, records)
    )
    incidents = [
        (30, "volume"),
        (60, "volume"),
        (90, "failure_rate"),
        (120, "rejected_share"),
    ]
    expected = [
        (feed, at(hour * HOUR), metric)
        for feed in (None, 1)
        for hour, metric in incidents
    ]
    assert (
        collect_sorted_rows(anomalies_df, "feed_id", "hour_start", "metric") == expected
    )


def test_every_hour_of_long_outage_is_flagged(spark):
    outage_hours = range(400, 640)
    hours_df = spark.range(1_000 * 40).select(F.floor(F.col("id") / 40).alias("hour"))
    records_df = hours_df.filter(
        ~F.col("hour").between(outage_hours[0], outage_hours[-1])
    ).select(
        F.lit(1).cast("long").alias("feed_id"),
        F.timestamp_seconds(F.col("hour") * HOUR + int(at(0).timestamp())).alias(
            "ingest_ts"
        ),
        F.lit("1/2/2020").alias("date"),
        F.lit("10.1.2.3").alias("ip_address"),
    )
    anomalies_df = detect_hourly_anomalies(make_log_df(spark, []), records_df).filter(
        "feed_id = 1 AND observed = 0"
    )
    assert collect_sorted_rows(anomalies_df, "hour_start") == [
        (at(hour * HOUR),) for hour in outage_hours
    ]


def test_models_handle_edge_case_tables(spark, odd_folder, dense_sampling):
    for query, column in [
        (examples.learn_missing_country, "confidence"),
        (examples.learn_publish_failure_risk, "risk"),
    ]:
        assert (
            query(spark, odd_folder)
            .agg(F.every(F.col(column).between(0, 1)))
            .first()[0]
        )
    forecasts = collect_sorted_rows(
        examples.forecast_hourly_volume(spark, odd_folder), "forecast"
    )
    scores = collect_sorted_rows(
        learning.detect_feed_anomalies(spark, odd_folder, threshold=0.5), "score"
    )
    assert forecasts and all(
        math.isfinite(value) and value >= 0 for (value,) in forecasts
    )
    assert scores and all(math.isfinite(value) for (value,) in scores)
