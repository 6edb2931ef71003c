"""Estimates the probability that a feed's next publish attempt fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.functions.columns import zero_if_null
from feedflow.functions.times import elapsed_seconds
from feedflow.models.evaluation import save_evaluation_metrics
from feedflow.operators.ordered import BlockPartitioner, last_before, sum_before
from feedflow.sources.publish_log import failed, filter_known_outcome

# Inclusive upper bounds of the feature buckets.
_ATTEMPT_GAP_BUCKETS = (10,)
_TIME_SINCE_FAILURE_BUCKETS = (30, 300, 3_600)
_FAILURE_RATE_BUCKETS = (0.02, 0.05, 0.1, 0.25)

# A feature combination's own failure rate outweighs the prior once it has this many attempts.
_PRIOR_ATTEMPTS = 50

_FEATURE_COLUMNS = ["previous", "pause", "calm", "track_record"]
_SCHEMA = (
    ", ".join(f"{name} int" for name in _FEATURE_COLUMNS)
    + ", attempts bigint, failures bigint"
)


class FailureRiskModel:
    """Estimates the failure rate of publish attempts for each combination of bucketed features.

    The features are the previous outcome (`previous`), the time since the previous attempt
    (`pause`), the time since the last failure (`calm`) and the feed's failure rate so far
    (`track_record`). They are computed only from the feed's earlier log lines.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def train(self, log: DataFrame) -> None:
        """Count outcomes per feature combination in a parsed log, and save the counts."""
        counts = (
            _add_features(log)
            .groupBy(*_FEATURE_COLUMNS)
            .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
        )
        counts.write.mode("overwrite").parquet(f"{self.folder}/situations")

    def predict(self, log: DataFrame) -> DataFrame:
        """Return the attempts with a known outcome, with their `failed` label and predicted `risk`."""
        counts = self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/situations")
        totals = counts.groupBy("previous").sum("attempts", "failures").collect()
        overall_rate = (sum(row[2] for row in totals) + 1) / (
            sum(row[1] for row in totals) + 2
        )
        prior = F.lit(overall_rate)
        for previous, attempts, failures in sorted(totals):
            rate = _smoothed_rate(failures, attempts, overall_rate)
            prior = F.when(F.col("previous") == previous, rate).otherwise(prior)

        # Safe to broadcast: the buckets allow at most a few hundred feature combinations.
        joined = _add_features(log).join(F.broadcast(counts), _FEATURE_COLUMNS, "left")
        risk = _smoothed_rate(zero_if_null("failures"), zero_if_null("attempts"), prior)
        return joined.select("seq", "feed_id", "log_date", "failed", risk.alias("risk"))

    def evaluate(self, scored: DataFrame) -> dict:
        """Report the AUC: the probability that a failed attempt ranks above a successful one."""
        counts_by_risk = scored.groupBy("risk").agg(
            F.count_if("failed").alias("failures"),
            F.count_if(~F.col("failed")).alias("successes"),
        )
        # The unpartitioned window is small: there is at most one row per feature combination.
        successes_below = (
            F.sum("successes").over(Window.orderBy("risk")) - F.col("successes") / 2
        )
        num_pairs = F.sum("failures").cast("double") * F.sum("successes")
        metrics = counts_by_risk.withColumn("outranked", successes_below).agg(
            zero_if_null(F.sum("failures")).alias("failures"),
            zero_if_null(F.sum("successes")).alias("successes"),
            F.try_divide(
                F.sum(F.col("failures") * F.col("outranked")), num_pairs
            ).alias("auc"),
        )
        return save_evaluation_metrics(metrics, self.folder)


def _smoothed_rate(failures, attempts, prior):
    """Return the failure rate smoothed towards `prior`. Accepts numbers or columns."""
    return (failures + _PRIOR_ATTEMPTS * prior) / (attempts + _PRIOR_ATTEMPTS)


def _add_features(log: DataFrame) -> DataFrame:
    attempts = filter_known_outcome(log).select(
        "seq", "feed_id", "log_date", "published_at", failed().alias("failed")
    )
    history = BlockPartitioner.by_sample(log, ["feed_id"], ["seq"]).scan(
        attempts,
        previous_failed=last_before("failed"),
        previous_at=last_before("published_at"),
        last_failed_at=last_before(F.when(F.col("failed"), F.col("published_at"))),
        attempts_so_far=sum_before(F.lit(1)),
        failures_so_far=sum_before(F.col("failed").cast("int")),
    )
    running_failure_rate = F.try_divide("failures_so_far", "attempts_so_far")
    return history.select(
        *attempts.columns,
        F.coalesce(F.col("previous_failed").cast("int"), F.lit(-1)).alias("previous"),
        _bucketize(
            elapsed_seconds("previous_at", "published_at"), _ATTEMPT_GAP_BUCKETS
        ).alias("pause"),
        _bucketize(
            elapsed_seconds("last_failed_at", "published_at"),
            _TIME_SINCE_FAILURE_BUCKETS,
        ).alias("calm"),
        _bucketize(running_failure_rate, _FAILURE_RATE_BUCKETS).alias("track_record"),
    )


def _bucketize(value: Column, upper_bounds: tuple[float, ...]) -> Column:
    """Return the bucket index of a value, or -1 if it is null."""
    return F.coalesce(
        sum((value > bound).cast("int") for bound in upper_bounds), F.lit(-1)
    )
