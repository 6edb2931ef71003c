"""Test sketches, sampling and fuzzy matching, whose exact output is unspecified."""

import math
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from feedflow.queries.customers import (
    approx_rolling_active_ids,
    stream_approx_distinct_ids,
)
from feedflow.queries.quality import sample_records_for_audit
from feedflow.queries.sql import equivalent_sql
from feedflow.reports.estimates import ActiveIdSketches, find_frequent_values
from feedflow.reports.identity import find_similar_customers
from feedflow.reports.quality import draw_audit_sample
from feedflow.sources.tables import Tables
from tests.support import (
    DAY_1,
    assert_same_rows,
    make_record,
    make_records_df,
    collect_sorted_rows,
    run_sql,
)


def close(estimate, truth):
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_rolling_counts_match_exact_distinct_counts(spark, odd_folder):
    records = collect_sorted_rows(
        Tables(spark, odd_folder).records(), "feed_id", "ingest_date", "id"
    )

    def count_distinct_ids(feed_id, end_date, window_days):
        start_date = end_date - timedelta(days=window_days - 1)
        return len(
            {
                id_
                for feed, day, id_ in records
                if feed == feed_id and start_date <= day <= end_date
            }
            - {None}
        )

    group_sizes = Counter(row[:2] for row in records)
    expected = [
        (*key, size, count_distinct_ids(*key, 7), count_distinct_ids(*key, 999))
        for key, size in sorted(group_sizes.items())
    ]
    assert collect_sorted_rows(approx_rolling_active_ids(spark, odd_folder)) == expected


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark, tmp_path):
    day_offset = (F.col("id") % 10).cast("int")
    records_df = spark.range(400_000).select(
        F.lit(1).cast("long").alias("feed_id"),
        F.date_add(F.lit(DAY_1), day_offset).alias("ingest_date"),
        (F.floor(F.col("id") / 10) + day_offset * 10_000).cast("string").alias("id"),
    )
    ActiveIdSketches(spark, str(tmp_path)).update(records_df)
    counts = collect_sorted_rows(
        ActiveIdSketches(spark, str(tmp_path)).rolling_counts()
    )
    for day_index, (*_, weekly_count, cumulative_count) in enumerate(counts):
        assert close(weekly_count, 40_000 + 10_000 * min(day_index, 6)) and close(
            cumulative_count, 40_000 + 10_000 * day_index
        )
    assert (
        spark.read.parquet(str(tmp_path)).agg(F.max(F.length("ids"))).first()[0]
        < 17_000
    )


def test_streaming_estimates_are_within_tolerance_on_supplied_tables(
    spark, supplied_tables
):
    folder = str(supplied_tables / "sf0.1")
    exact_rows = collect_sorted_rows(
        run_sql(folder, equivalent_sql("customer_profile_report"))
    )
    estimates = collect_sorted_rows(stream_approx_distinct_ids(spark, folder))
    for estimate, truth in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == truth[:2] and all(map(close, estimate[2:], truth[2:]))


def test_finds_frequent_values_among_rare_values_and_nulls(spark):
    row_id = F.col("id")
    df = spark.range(0, 200_000, 1, 7).select(
        F.when(row_id % 200 == 0, "just")
        .when(row_id % 201 == 0, "not quite")
        .otherwise(F.hex(row_id))
        .alias("a"),
        F.when(row_id < 100, "").when(row_id % 10 == 0, F.hex(row_id)).alias("b"),
        F.lit(None).cast("string").alias("c"),
    )
    frequent_values = collect_sorted_rows(find_frequent_values(df, ["a", "b", "c"]))
    assert frequent_values == [("a", "just", 1_000, 200_000)]
    frequent_values = collect_sorted_rows(find_frequent_values(df, ["b"], share=0.004))
    assert frequent_values == [("b", "", 100, 20_090)]


def test_audit_sample_is_stratified_unbiased_and_deterministic(spark, supplied_tables):
    folder = str(supplied_tables / "sf0.01")
    records_df = Tables(spark, folder).records()
    seqs_by_group = {}
    for seq, *group_key in collect_sorted_rows(
        records_df, "seq", "feed_id", "ingest_date"
    ):
        seqs_by_group.setdefault(tuple(group_key), []).append(seq)
    sample_df = sample_records_for_audit(spark, folder)
    sampled_rows = collect_sorted_rows(
        sample_df, "seq", "feed_id", "ingest_date", "group_records"
    )

    assert Counter(row[1:3] for row in sampled_rows) == {
        key: min(5, len(seqs)) for key, seqs in seqs_by_group.items()
    }
    relative_ranks = [
        (seqs_by_group[feed_id, day].index(seq) + 0.5) / size
        for seq, feed_id, day, size in sampled_rows
    ]
    assert abs(sum(relative_ranks) / len(sampled_rows) - 0.5) < 1.5 / math.sqrt(
        len(sampled_rows)
    )
    assert_same_rows(draw_audit_sample(records_df.repartition(5)), sample_df)

    clean_cols = ("country", "date", "ip_address")
    raw_cols = ("raw_country", "raw_date", "raw_ip")
    cleansed = run_sql(folder, equivalent_sql("cleanse_records"))
    assert set(collect_sorted_rows(sample_df, "seq", *clean_cols)) <= set(
        collect_sorted_rows(cleansed, "seq", *clean_cols)
    )
    assert set(collect_sorted_rows(sample_df, "seq", *raw_cols)) <= set(
        collect_sorted_rows(records_df, "seq", *clean_cols)
    )


def make_customer(record_id, **overrides):
    """Build a synthetic customer record, applying any field overrides."""
    defaults = {
        "first_name": "Marta",
        "last_name": "Lindqvist",
        "email": f"{record_id}@mail.example",
        "date_text": "04/11/2021",
        "country": "Peru",
        "ip_address": "10.1.2.3",
    }
    return make_record(0, id=record_id, **{**defaults, **overrides})


def test_fuzzy_match_requires_similar_name_and_matching_attributes(spark):
    customers = [
        make_customer("a"),
        make_customer("missing letter", last_name="Lindqist", ip_address="10.9.9.9"),
        make_customer(
            "swapped letters", first_name="MATRA", country=None, ip_address="10.1.7.7"
        ),
        make_customer("other date", date_text="unknown"),
        make_customer("same email", email=" A@mail.example"),
        make_customer("both names differ", first_name="Mart", last_name="Lindqvst"),
        make_customer("namesake", date_text="05/11/2021", ip_address="10.8.8.8"),
        make_customer("nameless 1", first_name=None, last_name="-"),
        make_customer("nameless 2", first_name=None, last_name="-"),
        make_customer("long 1", last_name="ab" * 5_000),
        make_customer("long 2", last_name="AB" * 5_000),
        make_customer("long 3", last_name="ab" * 5_000 + "c"),
        make_customer(None),
    ]
    assert collect_sorted_rows(
        find_similar_customers(make_records_df(spark, customers))
    ) == [
        ("long 2", "long 1", True, "address,country,date,network"),
        ("long 3", "long 1", False, "address,country,date,network"),
        ("missing letter", "a", False, "country,date"),
        ("other date", "a", True, "address,country"),
        ("swapped letters", "a", False, "date,network"),
    ]


def test_fuzzy_match_allows_at_most_one_edit_in_short_and_long_names(spark):
    long_name = "abcdefghi" * 8 + "j"
    first_names = {
        "1": "Ariana",
        "2": "Marian",
        "3": "Marion",
        "4": long_name,
        "5": long_name[:36] + "z" + long_name[37:],
        "6": "Eva",
        "7": "Ava",
    }
    records_df = make_records_df(
        spark,
        [
            make_customer(record_id, first_name=name)
            for record_id, name in first_names.items()
        ],
    )
    assert collect_sorted_rows(
        find_similar_customers(records_df), "id", "similar_id"
    ) == [("3", "2"), ("5", "4")]
    assert ("7", "6") in collect_sorted_rows(
        find_similar_customers(records_df, typo_letters=3), "id", "similar_id"
    )


def test_fuzzy_match_emits_one_link_per_duplicate_in_large_cluster(
    spark, dense_sampling
):
    customers = [make_customer(f"{i:03}") for i in range(300)]
    links = collect_sorted_rows(
        find_similar_customers(make_records_df(spark, customers)), "id", "similar_id"
    )
    assert links == [(f"{i:03}", "000") for i in range(1, 300)]
