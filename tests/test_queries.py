"""Test queries against their SQL equivalents and on supplied, edge-case and empty tables."""

import pytest

from feedflow.queries import catalog
from feedflow.queries.sql import equivalent_sql, has_sql
from tests.support import (
    DAY_1,
    DAY_2,
    QUERIES,
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

QUERIES_WITH_SQL = sorted(filter(has_sql, QUERIES))

# Physical plan operators that compare all row pairs or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_matches_sql(spark, query_name, input_dir):
    result_df = QUERIES[query_name](spark, input_dir)
    expected = run_sql(input_dir, equivalent_sql(query_name))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    return result_df


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_without_unscalable_operators(
    spark, supplied_tables, written_plans, capsys, name
):
    assert_matches_sql(spark, name, str(supplied_tables / "sf0.001")).explain()
    plans = "".join([capsys.readouterr().out, *written_plans])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_skewed_groups_split(
    spark, odd_folder, dense_sampling, name
):
    assert_matches_sql(spark, name, odd_folder)


@pytest.mark.parametrize(
    ("name", "parameters"),
    [
        ("backfill_daily_dataset", {"first": DAY_1, "last": DAY_2}),
        ("consume_topic_to_landing", {}),
        ("etl_gated_runs", {"as_of": at(10), "runs": 2}),
        ("release_quarantined_records", {}),
        ("rerun_publish_day", {"day": DAY_1}),
        ("run_feed_end_to_end", {}),
        ("stream_dashboard_series", {}),
        ("stream_failure_rate_windows", {}),
        ("stream_incremental_etl", {}),
        ("stream_monitor_metrics", {}),
    ],
)
def test_rerun_in_same_folder_is_idempotent(
    spark, odd_folder, tmp_path, name, parameters
):
    def run_query():
        return collect_sorted_rows(
            catalog()[name](spark, odd_folder, folder=str(tmp_path), **parameters)
        )

    first_result = run_query()
    assert first_result and run_query() == first_result


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
