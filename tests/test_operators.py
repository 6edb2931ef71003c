"""Test that the skew-safe operators return exact results and distribute work across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedflow.operators import ordered
from feedflow.operators.components import connected_components
from feedflow.operators.profile import compute_customer_profile
from feedflow.operators.ranking import top_n_per_group
from feedflow.operators.skew import SAMPLE_RATE_SETTING, skew_aware_join
from feedflow.operators.slices import split_by_range
from feedflow.operators.transfer import compute_transfer_status
from tests.support import (
    DAY,
    assert_same_rows,
    at,
    make_attempt,
    frame,
    make_log_df,
    collect_sorted_rows,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 300,000 rows, a third of which have key 0."""
    key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000 + 1).cast("long")
    )
    return spark.range(300_000).select(
        key.alias("key"), (F.col("id") * F.col("id")).alias("seq")
    )


@pytest.mark.parametrize("sample_rate", ["0", "0.02", "1"])
def test_block_scan_matches_plain_window(spark, setting, sample_rate):
    setting(SAMPLE_RATE_SETTING, sample_rate)
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["warm", "warm", None]
    values = [None] * 8 + [-5, 2, 9]
    rows = [
        (
            rng.choice([*keys, str(seq)]),
            at(rng.randrange(3) / 7),
            seq,
            rng.choice(values),
        )
        for seq in range(600)
    ]
    df = frame(spark, "key string, time timestamp, seq bigint, value bigint", rows)
    scanned_df = ordered.BlockPartitioner.by_sample(df, ["key"], ["time", "seq"]).scan(
        df,
        total=ordered.sum_before("value"),
        greatest=ordered.max_before("value"),
        nearest=ordered.last_before("value"),
        following=ordered.next_row_value("seq"),
        remaining=ordered.count_after(),
    )

    window = Window.partitionBy("key").orderBy("time", "seq")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.max("value").over(preceding_window),
        F.last("value", ignorenulls=True).over(preceding_window),
        F.lead("seq").over(window),
        F.count("*").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(scanned_df.drop("_block"), expected_df)


@pytest.mark.parametrize("tasks", ["3", "8"])
def test_block_partitioner_splits_hot_key(setting, lopsided, tasks):
    setting("spark.sql.shuffle.partitions", tasks)
    partitioner = ordered.BlockPartitioner.by_sample(lopsided, ["key"], ["seq"])
    max_block_size = (
        lopsided.groupBy("key", partitioner.block)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size < 20_000


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, setting, lopsided):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = skew_aware_join(
        lopsided, spark.range(5_001).toDF("key"), ["key"], "seq", "inner"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 60_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, dense_sampling, how):
    keys = ["hot"] * 60 + ["unknown"] * 30 + [None] * 30 + ["rare", "lost"]
    df = frame(spark, "seq bigint, key string", enumerate(keys))
    lookup_df = frame(
        spark,
        "key string, value bigint",
        [("hot", 1), ("rare", 2), (None, 3), ("x", 4)],
    )
    assert_same_rows(
        skew_aware_join(df, lookup_df, ["key"], "seq", how),
        df.join(lookup_df, "key", how),
    )


def test_top_n_applies_group_limit_before_shuffle(lopsided, capsys):
    top_n_per_group(lopsided, ["key"], ["seq"], 5, "place").explain()
    assert "row_number(), 5, Partial" in capsys.readouterr().out
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_group(lopsided, ["key"], ["seq"], 5_000, "place")


def test_connected_components_of_chain_star_and_cycle(spark, dense_sampling):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(40)]
    star = [("s", f"s{n}") for n in range(60)]
    cycle = [("y0", "y1"), ("y1", "y2"), ("y2", "y0"), ("y0", "y1")]
    edges_df = frame(spark, "a string, b string", [*chain, *star, *cycle, ("z", "z")])
    members = {}
    for node, label in collect_sorted_rows(connected_components(edges_df)):
        members.setdefault(label, []).append(node[0])
    assert sorted(members.values()) == [["c"] * 41, ["s"] * 61, ["y"] * 3, ["z"]]


def test_split_by_range_covers_each_row_once_without_splitting_days(spark):
    df = frame(spark, "time timestamp", [(at(n * 5_000.5),) for n in range(-50, 150)])
    splits = [
        collect_sorted_rows(split) for split in split_by_range(df, "time", 4, step=DAY)
    ]
    assert [row for split in splits for row in split] == collect_sorted_rows(df)
    days = [{ts.date() for (ts,) in split} for split in splits]
    assert all(days) and sum(map(len, days)) == len(set().union(*days))


def test_profile_breaks_ties_by_first_seen_country(spark):
    files = {
        "a": "11 Peru Female,12 Kenya Male,13 Kenya Male,14 Norway Female,15 Togo Male,"
        "16 Chile Male,2 Chile Male",
        "b": "1 Norway Male,2 Chile Male",
    }
    rows = [
        (name, *entry.split())
        for name, text in files.items()
        for entry in text.split(",")
    ]
    schema = "seq bigint, file string, id string, country string, gender string"
    records_df = frame(
        spark, schema, [(seq, *row) for seq, row in enumerate(rows)]
    ).repartition(5)
    assert collect_sorted_rows(compute_customer_profile(records_df, ["file"])) == [
        ("a", 7, 7, 5, "Kenya", "Peru", 5, 2),
        ("b", 2, 2, 2, "Norway", "Norway", 2, 0),
    ]
    assert collect_sorted_rows(compute_customer_profile(records_df)) == [
        (9, 8, 5, "Chile", "Peru", 7, 2)
    ]
    assert collect_sorted_rows(compute_customer_profile(records_df.limit(0))) == [
        (0, 0, 0, None, None, 0, 0)
    ]


def test_latest_publish_uses_last_timestamped_line_regardless_of_status(spark):
    lines = [make_attempt(seq, seconds=4 * seq) for seq in range(6)]
    lines += [
        make_attempt(6, seconds=2, status="FAILURE"),
        (7, 1, at(0).date(), "[id]=:TIMEOUT:never"),
    ]
    log_df = make_log_df(spark, lines)
    empty_df = frame(spark, "id string", [])
    assert collect_sorted_rows(compute_transfer_status(log_df, empty_df)) == [
        (7, 6, 1, at(2), 0, False)
    ]
    assert collect_sorted_rows(compute_transfer_status(log_df.limit(0), empty_df)) == [
        (0, 0, 0, None, 0, False)
    ]
