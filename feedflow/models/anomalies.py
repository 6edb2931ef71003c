"""Hourly anomaly detection against each feed's own baseline."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.cleansing import is_day_first_date, is_ipv4
from feedflow.functions.columns import zero_if_null
from feedflow.functions.times import epoch_hour, hour_start
from feedflow.models.volume import HOURS_PER_WEEK, VolumeModel
from feedflow.sources.publish_log import failed, filter_known_outcome, filter_valid_time
from feedflow.storage.scratch import materialize

_COUNT_COLUMNS = ("records", "rejected", "attempts", "failed")

# Maps each rate metric to its numerator and denominator columns.
_RATE_METRICS = {
    "failure_rate": ("failed", "attempts"),
    "rejected_share": ("rejected", "records"),
}

# An hour counts as an outage if its volume is below this fraction of the expected volume.
_OUTAGE_VOLUME_RATIO = 0.1

# Cap on a rate's dispersion in the first scoring pass, so that an incident cannot mask itself by
# inflating the dispersion estimate.
_INITIAL_DISPERSION = 4.0


def detect_hourly_anomalies(
    log: DataFrame, records: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return one row per feed, hour and metric whose `score` reaches `threshold`.

    The metrics are `volume`, `failure_rate`, and `rejected_share`: the fraction of records with an
    invalid date or IP address. The score is the deviance residual of `observed` against `expected`,
    scaled for the feed's dispersion. Volume is flagged in both directions, rates only when high.
    Consecutive outage hours share one score, since a long outage is less likely than a short one.
    Rows with a null `feed_id` aggregate all feeds, which reveals a global outage even when
    individual feeds are often idle.
    """
    hourly = materialize(_aggregate_hourly_counts(log, records), "hourly-counts")
    volumes = _score_volume(_estimate_expected_volume(hourly), threshold)
    scored = volumes.unionByName(_score_rates(hourly, threshold))
    is_low_volume = (F.col("metric") == "volume") & (F.col("score") <= -threshold)
    return scored.filter((F.col("score") >= threshold) | is_low_volume).select(
        "feed_id",
        hour_start("hour").alias("hour_start"),
        "metric",
        "observed",
        "expected",
        "score",
    )


def _aggregate_hourly_counts(log: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate counts per feed and hour, leaving each feed at most one row per calendar hour."""
    attempts = filter_valid_time(filter_known_outcome(log)).select(
        "feed_id",
        epoch_hour("published_at").alias("hour"),
        F.lit(1).alias("attempts"),
        failed().cast("int").alias("failed"),
    )
    ingested = records.select(
        "feed_id",
        epoch_hour("ingest_ts").alias("hour"),
        F.lit(1).alias("records"),
        (~(is_day_first_date("date") & is_ipv4("ip_address")))
        .cast("int")
        .alias("rejected"),
    )
    sums = [zero_if_null(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
    events = attempts.unionByName(ingested, allowMissingColumns=True)
    per_feed = events.groupBy("feed_id", "hour").agg(*sums)
    return per_feed.groupingSets(
        [["feed_id", "hour"], ["hour"]], "feed_id", "hour"
    ).agg(*sums)


def _estimate_expected_volume(hourly: DataFrame) -> DataFrame:
    """Return the observed and expected volume per feed and hour, filling gaps with zero counts.

    Covers every hour from a feed's first record to the last record of any feed.
    """
    active = hourly.filter(F.col("records") > 0)
    end_hour = (active.agg(F.max("hour")).first()[0] or 0) + 1
    model = VolumeModel.fit(active, end_hour)

    feed_window = Window.partitionBy("feed_id")
    next_active_hour = F.coalesce(
        F.lead("hour").over(feed_window.orderBy("hour")), F.lit(end_hour)
    )
    spans = active.withColumn("until", next_active_hour - 1).join(
        model.feeds.withColumnRenamed("feed_id", "feed"),
        F.col("feed_id").eqNullSafe(F.col("feed")),
    )
    # Explode gaps into weeks first, then hours, so that long gaps do not build huge arrays.
    weeks = spans.withColumn(
        "week", F.explode(F.sequence("hour", "until", F.lit(HOURS_PER_WEEK)))
    )
    week_end = F.least("until", F.col("week") + HOURS_PER_WEEK - 1)
    hours = weeks.withColumn("judged", F.explode(F.sequence("week", week_end)))
    return hours.select(
        "feed_id",
        F.col("judged").alias("hour"),
        F.lit("volume").alias("metric"),
        F.when(F.col("judged") == F.col("hour"), F.col("records"))
        .otherwise(0.0)
        .alias("observed"),
        model.expected(F.col("judged")).alias("expected"),
    )


def _score_volume(volumes: DataFrame, threshold: float) -> DataFrame:
    """Score volume in two passes. The second excludes spikes from the dispersion estimate."""
    observed = F.col("observed")
    expected = F.col("expected")
    feed_window = Window.partitionBy("feed_id")
    deviance = 2 * (
        _log_likelihood_ratio_term(observed, expected) - (observed - expected)
    )
    is_outage = observed < _OUTAGE_VOLUME_RATIO * expected
    last_healthy_hour = F.max(F.when(~is_outage, F.col("hour"))).over(
        feed_window.orderBy("hour")
    )
    outage_deviance = F.sum(F.when(is_outage, deviance)).over(
        Window.partitionBy("feed_id", "last_sound")
    )
    volumes = volumes.withColumn("last_sound", last_healthy_hour).withColumns(
        {
            "deviance": F.when(is_outage, outage_deviance).otherwise(deviance),
            "score": F.lit(0.0),
        }
    )
    for _ in range(2):
        # Records arrive in bursts, so counts are overdispersed by roughly the typical burst size.
        dispersion = _dispersion(observed - expected, expected, threshold)
        score = F.signum(observed - expected) * _safe_sqrt(
            F.col("deviance") / dispersion
        )
        volumes = volumes.withColumn("score", score)
    return volumes.drop("last_sound", "deviance")


def _score_rates(hourly: DataFrame, threshold: float) -> DataFrame:
    """Score both rates in two passes. The second excludes flagged hours from the baseline."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(hits_col).alias("hits"),
            F.col(trials_col).alias("trials"),
        )
        for name, (hits_col, trials_col) in _RATE_METRICS.items()
    ]
    rates = hourly.select("feed_id", "hour", F.inline(F.array(*metric_structs)))
    rates = rates.filter(F.col("trials") > 0).withColumn("score", F.lit(0.0))
    hits = F.col("hits")
    trials = F.col("trials")
    rate = F.col("expected")
    residual = hits - trials * rate
    deviance = 2 * (
        _log_likelihood_ratio_term(hits, trials * rate)
        + _log_likelihood_ratio_term(trials - hits, trials * (1 - rate))
    )
    for max_dispersion in (_INITIAL_DISPERSION, math.inf):
        baseline_rate = (_baseline_total(hits, threshold) + 1) / (
            _baseline_total(trials, threshold) + 2
        )
        # Failures come in streaks, so they are overdispersed relative to independent trials.
        dispersion = F.least(
            _dispersion(residual, trials * rate * (1 - rate), threshold),
            F.lit(max_dispersion),
        )
        score = F.signum(residual) * _safe_sqrt(deviance / dispersion)
        rates = rates.withColumn("expected", baseline_rate).withColumn("score", score)
    observed = (hits / trials).alias("observed")
    return rates.select("feed_id", "hour", "metric", observed, "expected", "score")


def _baseline_total(value: Column, threshold: float) -> Column:
    """Sum `value` per feed and metric over the hours that score below `threshold`."""
    is_baseline = F.col("score") < threshold
    return zero_if_null(
        F.sum(F.when(is_baseline, value)).over(Window.partitionBy("feed_id", "metric"))
    )


def _dispersion(residual: Column, variance: Column, threshold: float) -> Column:
    """Estimate dispersion as the ratio of observed to model variance, with a minimum of 1."""
    observed_var, model_var = (
        _baseline_total(value, threshold) for value in (F.pow(residual, 2), variance)
    )
    return F.greatest(F.try_divide(observed_var, model_var), F.lit(1.0))


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    """Return observed * ln(observed / expected), or 0 if `observed` is 0."""
    return F.when(
        observed > 0, observed * F.log(F.try_divide(observed, expected))
    ).otherwise(0.0)


def _safe_sqrt(value: Column) -> Column:
    """Return the square root, clamping negative values caused by floating-point error to 0."""
    return F.sqrt(F.greatest(value, F.lit(0.0)))
