"""Sketch-based aggregations that avoid shuffling every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.operators.sketches import hll_sketch
from feedflow.storage.partitioned import PartitionedDataset


class ActiveIdSketches:
    """HyperLogLog sketches of ids per feed and day, mergeable over any date range."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "feed_id bigint, ingest_date date, records bigint, ids binary"
        self._dataset = PartitionedDataset(spark, path, schema, ("ingest_date",))

    def update(self, records: DataFrame) -> None:
        """Build sketches from complete days of records and overwrite those days' partitions."""
        sketches = records.groupBy("feed_id", "ingest_date").agg(
            F.count("*").alias("records"), hll_sketch("id").alias("ids")
        )
        self._dataset.replace_touched(sketches)

    def rolling_counts(self, days: int = 7) -> DataFrame:
        """Estimate each feed's distinct ids over the last `days` days and to date."""
        date_window = Window.partitionBy("feed_id").orderBy(F.unix_date("ingest_date"))
        windows = {
            f"ids_{days}_days": date_window.rangeBetween(1 - days, 0),
            "ids_to_date": date_window,
        }
        estimates = {
            name: F.hll_sketch_estimate(F.hll_union_agg("ids").over(window))
            for name, window in windows.items()
        }
        return self._dataset.read().withColumns(estimates).drop("ids")


def find_frequent_values(
    records: DataFrame, fields: Sequence[str], share: float = 0.005
) -> DataFrame:
    """Find the values that make up at least `share` of a field's non-null values.

    A Misra-Gries summary yields a few hundred candidates per field with no false negatives. A
    second pass counts only those candidates, which makes the result exact.
    """
    values = records.select(*fields)
    # Lower the support to allow for the summary's null slot and the rounding of its size.
    candidates = values.freqItems(list(fields), support=0.8 * share).first()
    field_structs = [
        F.struct(
            F.when(F.isnotnull(field), field).alias("field"),
            F.when(F.col(field).isin(field_candidates), F.col(field)).alias(
                "field_value"
            ),
        )
        for field, field_candidates in zip(fields, candidates)
    ]
    # Non-candidate values are counted together under a null `field_value`.
    unpivoted = values.select(F.inline(F.array(*field_structs))).filter(
        F.isnotnull("field")
    )
    counts = unpivoted.groupBy("field", "field_value").agg(
        F.count("*").alias("approx_records")
    )
    totals = counts.withColumn(
        "field_records", F.sum("approx_records").over(Window.partitionBy("field"))
    )
    is_frequent = F.col("approx_records") / F.col("field_records") >= share
    return totals.filter(F.isnotnull("field_value") & is_frequent)
