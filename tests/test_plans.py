"""Test query plan properties that cannot be verified from results alone."""

import re

import pytest

from tests.support import QUERIES


@pytest.fixture
def executed_plan(spark, odd_folder, capsys):
    """Return a function that runs a query and returns its final adaptive execution (AQE) plan."""

    def get_final_plan(name):
        result_df = QUERIES[name](spark, odd_folder)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "scan_json_lines",
        "extract_json_fields",
        "profile_per_file",
        "schema_drift_report",
    ],
)
def test_json_is_parsed_once(executed_plan, name):
    assert executed_plan(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "approx_publish_gap_quantiles",
        "country_gender_totals",
        "customer_profile_report",
        "feed_uptime",
        "field_completeness_profile",
        "publish_stalls",
        "status_distribution",
    ],
)
def test_table_is_scanned_once(executed_plan, name):
    assert executed_plan(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "consume_topic_to_landing",
        "customer_identity_clusters",
        "stream_drop_resent_messages",
        "stream_monitor_metrics",
        "stream_topic_to_profile",
    ],
)
def test_writes_avoid_python_udfs_and_single_partition_coalesce(
    spark, odd_folder, written_plans, name
):
    QUERIES[name](spark, odd_folder)
    assert written_plans and not re.search(
        "Python|Pandas|Arrow|Coalesce 1", "".join(written_plans)
    )


def test_attempt_status_is_computed_without_join(spark, odd_folder, written_plans):
    QUERIES["publish_source_documents"](spark, odd_folder)
    assert written_plans and "Join" not in "".join(written_plans)


def test_gated_runs_share_input_scans(spark, odd_folder, written_plans, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    QUERIES["etl_gated_runs"](spark, odd_folder)
    plans = "".join(written_plans)
    assert plans.count("publish_log.parquet") == 1
    assert plans.count("landing_lines.parquet") == 2


def test_micro_batch_does_not_reread_its_own_arrivals(spark, odd_folder, written_plans):
    QUERIES["stream_overdue_deliveries"](spark, odd_folder)
    assert written_plans and not re.search(
        "FileScan.*last_in_slot", "".join(written_plans)
    )


def test_ids_are_not_replicated_for_day_or_gender_totals(executed_plan):
    plan_nodes = executed_plan("country_gender_totals").splitlines()
    id_node_index = next(
        i for i, node in enumerate(plan_nodes) if re.search(r"\bid#", node)
    )
    expand_nodes = [
        node
        for node in plan_nodes[id_node_index:]
        if re.search("Generate|Expand", node)
    ]
    assert len(expand_nodes) == 1 and "explode([0,2])" in expand_nodes[0]


def test_unused_columns_are_pruned(executed_plan):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", executed_plan("country_histogram")
    )
    assert re.findall(r"(\w+)#", columns) == ["seq", "ingest_ts", "country"]


def test_file_name_filter_is_pushed_down(executed_plan):
    assert "StringEndsWith(file_name,.json)" in executed_plan("count_word_matches")


@pytest.mark.parametrize(
    "name",
    [
        "customer_change_history",
        "failure_streaks",
        "late_arrival_report",
        "publish_log_integrity",
        "topic_offset_audit",
    ],
)
def test_row_level_windows_are_partitioned_by_block(
    executed_plan, dense_sampling, name
):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", executed_plan(name)
    )
    row_windows = [
        window for window in windows if re.search(r"(seq|offset_no)#\w+ ASC", window)
    ]
    assert row_windows and all("_block#" in window for window in row_windows)
