"""Jobs and reports about customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.functions.times import SECONDS_PER_DAY
from feedflow.operators.slices import split_by_range
from feedflow.plans.current_customers import CurrentCustomers
from feedflow.reports import customers, identity
from feedflow.reports.estimates import ActiveIdSketches
from feedflow.sources.tables import Tables
from feedflow.storage.scratch import create_scratch_folder
from feedflow.streaming.customers import DistinctCountEstimator


def drop_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each feed's records, keeping the first arrival and its number of `copies`.

    Duplicates must match on all eight raw fields; a matching id alone is not enough.
    """
    tables = Tables(spark, data_dir)
    deduplicated = customers.deduplicate_records(tables.records()).withColumnRenamed(
        "date", "date_text"
    )
    return deduplicated.select(*tables.read("customer_records").columns, "copies")


def upsert_current_customers(
    spark: SparkSession, data_dir: str, *, loads: int = 3, folder: str | None = None
) -> DataFrame:
    """Upsert records into the customer table in several batches of whole days.

    Returns the latest cleansed record for each id, with its first-seen and last-seen times.
    """
    table = CurrentCustomers(spark, folder or create_scratch_folder(spark, "customers"))
    for batch in split_by_range(
        Tables(spark, data_dir).records(), "ingest_ts", loads, step=SECONDS_PER_DAY
    ):
        table.upsert(batch)
    return table.read()


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's names, email, gender and country.

    Each row is a version, valid from its first record until the next version starts. The current
    version is open-ended.
    """
    return customers.build_change_history(Tables(spark, data_dir).cleansed_records())


def daily_customer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily customer growth and retention.

    Active ids are `new` or `returning`, `lapsed` ids were active the previous day but not the
    current one, and `total_ids` is the cumulative count of distinct ids.
    """
    return customers.compute_daily_churn(Tables(spark, data_dir).records())


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid IP addresses shared by multiple ids, typically proxies or fake values.

    Returns the ids, records, countries and time span for each address.
    """
    return customers.find_shared_ip_addresses(Tables(spark, data_dir).records())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by finding connected components of ids linked by shared emails.

    Each cluster is labeled with its lexicographically smallest id. Unlinked ids are singletons.
    """
    return identity.cluster_by_email(Tables(spark, data_dir).records())


def match_similar_customers(
    spark: SparkSession, data_dir: str, *, typo_letters: int = identity.MIN_TYPO_LETTERS
) -> DataFrame:
    """Find likely duplicate accounts that email matching misses, using fuzzy names and attributes.

    Returns links from an `id` to an earlier `similar_id`, with the attributes that match. Names
    with fewer than `typo_letters` letters must match exactly.
    """
    return identity.find_similar_customers(
        Tables(spark, data_dir).records(), typo_letters
    )


def approx_rolling_active_ids(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Estimate rolling 7-day and all-time customer counts per feed and day, to within about 1-2%.

    Stores a small sketch per feed and day and computes the counts from the sketches alone.
    """
    sketches = ActiveIdSketches(
        spark, folder or create_scratch_folder(spark, "sketches")
    )
    sketches.update(Tables(spark, data_dir).records())
    return sketches.rolling_counts(days=7)


def stream_approx_distinct_ids(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Estimate daily distinct id and country counts from the stream, to within about 1-2%.

    Unlike the streaming monitor, this stores no ids, so its state stays small for any feed.
    """
    estimator = DistinctCountEstimator(
        spark, folder or create_scratch_folder(spark, "estimates")
    )
    return estimator.catch_up(Tables(spark, data_dir).record_stream()).read()
