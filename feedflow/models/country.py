"""Predicts a record's country from its IP address and email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.cleansing import normalize_country, normalize_email
from feedflow.functions.text import null_if_empty
from feedflow.models.evaluation import save_evaluation_metrics
from feedflow.operators.skew import skew_aware_join

_SCHEMA = "kind string, clue string, confidence double, country string"
_NO_FEATURE = "none"

# Padded or truncated IP addresses are invalid, but still start with their network prefix.
_NETWORK_PREFIX_PATTERN = r"\A\s*([0-9]{1,3}\.[0-9]{1,3})\."


class CountryModel:
    """Stores the most frequent country for each email, domain and network prefix seen in training.

    The confidence of a feature value (`clue`) is that country's share of its records, smoothed by
    adding 1 to the denominator so that a value seen once does not get full confidence. Prediction
    uses the record's highest-confidence feature, or the most frequent country overall.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def train(self, records: DataFrame) -> None:
        """Train on the raw records that have a country, and save the model."""
        features = {**_feature_columns(), _NO_FEATURE: F.lit("")}
        feature_structs = [
            F.struct(F.lit(name).alias("kind"), value.alias("clue"))
            for name, value in features.items()
        ]
        labelled = records.filter(F.col("country") != "").withColumn(
            "country", _label()
        )
        exploded = labelled.select(
            "country", F.inline(F.array(*feature_structs))
        ).filter(F.isnotnull("clue"))
        counts = exploded.groupBy("kind", "clue", "country").agg(
            F.count("*").alias("records")
        )
        model = counts.groupBy("kind", "clue").agg(
            (F.max("records") / (F.sum("records") + 1)).alias("confidence"),
            F.min_by("country", F.struct(-F.col("records"), "country")).alias(
                "country"
            ),
        )
        model.write.mode("overwrite").parquet(f"{self.folder}/clues")

    def predict(self, records: DataFrame) -> DataFrame:
        """Add `predicted_country` and `confidence` to raw records; `country` becomes the label."""
        features = _feature_columns()
        scored = records.withColumns(
            {f"{name}_clue": value for name, value in features.items()}
        )
        featurized = scored
        for name in features:
            lookup = self._stored(name).select(
                F.col("clue").alias(f"{name}_clue"),
                F.struct("confidence", "country").alias(f"by_{name}"),
            )
            scored = skew_aware_join(
                scored, lookup, [f"{name}_clue"], "seq", sample_from=featurized
            )
        best = F.greatest(self._fallback(), *(f"by_{name}" for name in features))
        return scored.select(
            *records.drop("country").columns,
            _label().alias("country"),
            best["country"].alias("predicted_country"),
            best["confidence"].alias("confidence"),
        )

    def evaluate(self, scored: DataFrame) -> dict:
        """Report accuracy on labelled rows for the model and for a majority-class baseline."""

        def accuracy(prediction: Column) -> Column:
            return F.try_divide(
                F.count_if(prediction == F.col("country")), F.count("country")
            )

        metrics = scored.agg(
            F.count("country").alias("labelled"),
            accuracy(F.col("predicted_country")).alias("accuracy"),
            accuracy(self._fallback()["country"]).alias("baseline_accuracy"),
        )
        return save_evaluation_metrics(metrics, self.folder)

    def _stored(self, feature_name: str) -> DataFrame:
        model = self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/clues")
        return model.filter(F.col("kind") == feature_name)

    def _fallback(self) -> Column:
        """Return the majority-class prediction. Its fields are null without training data."""
        overall = self._stored(_NO_FEATURE).select("confidence", "country").collect()
        confidence, country = overall[0] if overall else (None, None)
        return F.struct(
            F.lit(confidence).cast("double").alias("confidence"),
            F.lit(country).cast("string").alias("country"),
        )


def _label() -> Column:
    return normalize_country(null_if_empty("country"))


def _feature_columns() -> dict[str, Column]:
    email = normalize_email("email")
    return {
        "email": email,
        "domain": F.substring_index(email, "@", -1),
        "network": F.nullif(
            F.regexp_extract("ip_address", _NETWORK_PREFIX_PATTERN, 1), F.lit("")
        ),
    }
