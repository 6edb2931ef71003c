"""Reports on customer countries. All reports take cleansed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.columns import zero_if_null
from feedflow.functions.text import skeleton
from feedflow.operators.ranking import top_n_per_group
from feedflow.operators.skew import skew_aware_join
from feedflow.storage.scratch import materialize

# The bit set in `total_level` when a dimension is rolled up.
_GROUPING_BITS = {"ingest_date": 4, "country": 2, "gender": 1}


def count_by_country(records: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count records per group and non-null country, with the earliest `seq` as `first_seq`."""
    counts = records.groupBy(*group_cols, "country").agg(
        F.count("country").alias("records"), F.min("seq").alias("first_seq")
    )
    # Filter on the count: a predicate on `country` would be pushed down and run cleansing twice.
    return counts.filter(F.col("records") > 0)


def rank_countries_per_feed(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each feed's most and least frequent countries, breaking ties by first occurrence."""
    counts = materialize(count_by_country(records, ["feed_id"]), "country-counts")
    totals = counts.groupBy("feed_id").agg(F.sum("records").alias("total"))
    exploded = counts.withColumn("side", F.explode(F.lit(["most", "least"])))
    sort_key = F.when(F.col("side") == "most", -F.col("records")).otherwise(
        F.col("records")
    )
    ranked = top_n_per_group(
        exploded.withColumn("rank", sort_key),
        ["feed_id", "side"],
        ["rank", "first_seq"],
        top_n,
        "place",
    )
    share = (F.col("records") / F.col("total")).alias("share")
    return ranked.join(totals, "feed_id").select(
        "feed_id", "side", "place", "country", "records", share
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Map each variant country spelling to the most frequent spelling with the same letters."""
    spellings = count_by_country(records).withColumn("skeleton", skeleton("country"))
    spellings = materialize(spellings, "spellings").filter(F.col("skeleton") != "")
    most_frequent = F.min_by(
        F.struct(
            F.col("country").alias("usual_spelling"),
            F.col("records").alias("usual_records"),
        ),
        F.struct(-F.col("records"), "first_seq"),
    )
    canonical = spellings.groupBy("skeleton").agg(most_frequent.alias("usual"))
    mapped = skew_aware_join(
        spellings, canonical, ["skeleton"], spread_by="first_seq", how="inner"
    )
    variants = mapped.filter(F.col("country") != F.col("usual.usual_spelling"))
    return variants.select(F.col("country").alias("variant"), "records", "usual.*")


def compute_distribution_drift(records: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the total variation distance of each day's country mix from a trailing baseline."""
    counts = materialize(count_by_country(records, ["ingest_date"]), "country-counts")
    exploded = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    exploded = exploded.withColumn("ingest_date", F.date_add("ingest_date", "age"))

    def sum_records_if(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("records"))))

    day_count = sum_records_if(F.col("age") == 0)
    baseline_count = sum_records_if(F.col("age") > 0)
    country_counts = exploded.groupBy("ingest_date", "country").agg(
        day_count.alias("on_day"), baseline_count.alias("before")
    )
    daily_totals = exploded.groupBy("ingest_date").agg(
        day_count.alias("day_records"), baseline_count.alias("baseline_records")
    )
    daily_totals = daily_totals.filter(
        (F.col("day_records") > 0) & (F.col("baseline_records") > 0)
    )

    # Compare shares as decimals over a common denominator, so rounding cannot affect ties.
    day_total = F.col("day_records").cast("decimal(18,0)")
    baseline_total = F.col("baseline_records").cast("decimal(18,0)")
    change = F.col("on_day") * baseline_total - F.col("before") * day_total
    denominator = (day_total * baseline_total).cast("double")
    # `daily_totals` has one row per calendar day, so it is small enough to broadcast.
    changes = country_counts.join(F.broadcast(daily_totals), "ingest_date").withColumn(
        "change", change
    )
    drift = changes.groupBy("ingest_date", "day_records", "baseline_records").agg(
        (F.sum(F.abs("change")).cast("double") / denominator / 2).alias("drift"),
        F.min_by("country", F.struct(-F.col("change"), "country")).alias("top_gainer"),
        (F.max("change").cast("double") / denominator).alias("top_gain"),
    )
    return drift.withColumnRenamed("day_records", "records")


def totals_by_day_country_gender(records: DataFrame) -> DataFrame:
    """Count records and distinct ids for every grouping set of day, country and gender.

    A plain cube would shuffle each id eight times; this shuffles it twice, with and without its
    country. Only one row per id is flagged for each rollup over day or gender, so those rollups are
    plain sums and no task holds a set of their ids. Records are pre-aggregated to distinct
    combinations, which bounds each window partition to days x genders rows.
    """
    group_cols = ["total_level", *_GROUPING_BITS]
    detail_rows = records.select("id", *_GROUPING_BITS, F.lit(0).alias("total_level"))
    combinations = (
        _with_totals(detail_rows, "country").groupBy("id", *group_cols).count()
    )

    id_window = Window.partitionBy("id", "country", "total_level")
    day_window = id_window.orderBy("ingest_date")
    gender_window = id_window.orderBy("gender")
    first_row_flags = {
        "first_of_id": F.row_number().over(day_window) == 1,
        "first_of_day": F.row_number().over(day_window) == F.rank().over(day_window),
        "first_of_gender": F.row_number().over(gender_window)
        == F.rank().over(gender_window),
    }
    flagged = combinations.withColumns(first_row_flags)
    group_counts = flagged.groupBy(*group_cols).agg(
        F.sum("count").alias("records"),
        F.count("id").alias("ids"),
        *(
            F.count(F.when(F.col(flag), F.col("id"))).alias(flag)
            for flag in first_row_flags
        ),
    )

    expanded = _with_totals(_with_totals(group_counts, "ingest_date"), "gender")
    id_count = (
        F.when(_is_total("ingest_date") & _is_total("gender"), F.col("first_of_id"))
        .when(_is_total("ingest_date"), F.col("first_of_gender"))
        .when(_is_total("gender"), F.col("first_of_day"))
        .otherwise(F.col("ids"))
    )
    return expanded.groupBy(*group_cols).agg(
        F.sum("records").alias("records"),
        zero_if_null(F.sum(id_count)).alias("distinct_ids"),
    )


def _is_total(dimension: str) -> Column:
    """Return whether `dimension` is rolled up at the row's `total_level`."""
    return F.col("total_level").bitwiseAND(_GROUPING_BITS[dimension]) != 0


def _with_totals(df: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice: unchanged, and with `dimension` nulled and its grouping bit set."""
    exploded = df.withColumn("added", F.explode(F.lit([0, _GROUPING_BITS[dimension]])))
    return exploded.withColumns(
        {
            dimension: F.when(F.col("added") == 0, F.col(dimension)),
            "total_level": F.col("total_level") + F.col("added"),
        }
    ).drop("added")
