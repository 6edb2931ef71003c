"""Test each report on small boundary-case inputs against hand-computed results.

All customer data and malformed input in this module is synthetic.
"""

from datetime import timedelta

import pytest

from feedflow.queries import catalog
from tests.support import (
    DAY,
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    make_attempt,
    log_line,
    message,
    make_record,
    collect_sorted_rows,
    write_tables,
)

HOUR = 3_600
JUST_BEFORE_MIDNIGHT = DAY - 0.000001


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables, with all others empty."""
    return lambda name, **tables: collect_sorted_rows(
        catalog()[name](spark, write_tables(tmp_path, **tables))
    )


def make_records_with(field, values, seconds=0):
    return [
        make_record(seq, seconds, **{field: value}) for seq, value in enumerate(values)
    ]


def make_log_rows(*lines):
    return [(seq, 1, DAY_1, line) for seq, line in enumerate(lines)]


def make_file_rows(file_name, *lines, day=DAY_1, first_seq=0):
    """Build the `processed_ledger` or `daily_lines` rows for one file."""
    return [(seq, 1, day, file_name, line) for seq, line in enumerate(lines, first_seq)]


def test_stall_requires_gap_over_ten_seconds(report):
    times = [DAY + 83, 0, 10, 10, 21, DAY]
    assert report(
        "publish_stalls", publish_log=[make_attempt(*args) for args in enumerate(times)]
    ) == [
        (1, at(10), at(21), 11),
        (1, at(21), at(DAY), DAY - 21),
        (1, at(DAY), at(DAY + 83), 83),
    ]


def test_uptime_merges_overlaps_and_spans_midnight(report):
    log = [
        make_attempt(1, 100),
        make_attempt(2, 105, "FAILURE"),
        make_attempt(3, DAY - 3),
    ]
    assert report("feed_uptime", publish_log=log) == [
        (1, DAY_1, 19, 19 / DAY),
        (1, DAY_2, 8, 8 / DAY),
    ]


def test_gap_quantiles_include_zero_length_gaps(report):
    log = [make_attempt(*args) for args in enumerate([0, 0, 0, 4, 87])]
    assert report("approx_publish_gap_quantiles", publish_log=log) == [
        (1, 4, 0, 83, 83, 83)
    ]


def test_age_gate_is_closed_from_two_to_ten_seconds(report):
    log = [make_attempt(age, DAY - age, feed_id=age) for age in (1, 2, 10, 11)]
    gate_states = [row[-2:] for row in report("publish_age_gate", publish_log=log)]
    assert gate_states == [(1, True), (2, False), (10, False), (11, True)]


def test_recovery_is_first_success_after_first_failure(report):
    statuses = ["SUCCESS", "FAILURE", "success", "SUCCESS", "SUCCESS", "FAILURE"]
    log = [make_attempt(seq, 100 - seq, status) for seq, status in enumerate(statuses)]
    log += [
        make_attempt(8, 0, "FAILURE", record_id="007"),
        make_attempt(9, 0, "FAILURE", record_id=""),
    ]
    assert report("publish_retry_outcomes", publish_log=log) == [
        (1, "007", 1, 1, 8, None, None, "FAILURE"),
        (1, "7", 5, 2, 1, 3, -2, "FAILURE"),
    ]


def test_only_success_ends_failure_streak(report):
    statuses = ["FAILURE", "TIMEOUT", "FAILURE", "SUCCESS", "FAILURE"]
    log = [
        make_attempt(seq, DAY - 1 + seq, status) for seq, status in enumerate(statuses)
    ]
    assert report("failure_streaks", publish_log=log) == [
        (1, 0, 2, 2, at(DAY - 1), at(DAY + 1), True),
        (1, 4, 4, 1, at(DAY + 3), at(DAY + 3), False),
    ]


MALFORMED_LOG = make_log_rows(
    log_line(7, "SUCCESS", DAY),
    "[id]=8:failure:20240230120000",
    log_line("", "FAILURE", 5),
    log_line("", "FAILURE", 5) + "\r",
    " ",
    "[id]=9",
)


def test_integrity_report_counts_line_under_each_failed_check(report):
    assert report("publish_log_integrity", publish_log=MALFORMED_LOG) == [
        (1, DAY_1, 5, 2, 2, 2, 1, 1, 1)
    ]


def test_status_comparison_is_case_sensitive(report):
    assert report("status_distribution", publish_log=MALFORMED_LOG) == [
        (DAY_1, None, 1, 0.2),
        (DAY_1, "FAILURE", 2, 0.4),
        (DAY_1, "SUCCESS", 1, 0.2),
        (DAY_1, "failure", 1, 0.2),
    ]
    failures = [(seq, 1, DAY_1, None, at(5)) for seq in (2, 3)]
    assert report("filter_by_status", publish_log=MALFORMED_LOG) == failures


def test_transfer_status_uses_last_written_publish_and_counts_empty_id_as_processed(
    report,
):
    records = make_records_with("id", ["", None], DAY)
    assert report(
        "transfer_status_report", publish_log=MALFORMED_LOG, customer_records=records
    ) == [
        (1, DAY_1, 3, 1, 2, at(5), 0, False),
        (1, DAY_2, 0, 0, 0, None, 1, True),
    ]


def test_long_inactive_feed_is_reported_as_stale(report):
    records = [
        make_record(1, id="7", country="TOGO", gender="Male"),
        make_record(2, id="7", country="peru"),
    ]
    tables = {
        "publish_log": [make_attempt(1, 400 * DAY)],
        "processed_ledger": make_file_rows("a", "ID", "7"),
    }
    transfer = (1, 1, 0, at(400 * DAY), 1, True)
    profile = (2, 1, 2, "Togo", "Togo", 1, 0)
    overview = report("feed_overview", customer_records=records, **tables)
    assert overview == [(1, *transfer, *profile, "Not Streaming Now")]
    assert report("stream_liveness", **tables)[0][-1] == "Not Streaming Now"


def test_latency_is_measured_from_last_success_at_or_before_arrival(report):
    log = [
        make_attempt(1, 10),
        make_attempt(2, 20),
        make_attempt(3, 25, "FAILURE"),
        make_attempt(4, 0, record_id=""),
    ]
    records = [
        make_record(seq, seconds, id="7")
        for seq, seconds in enumerate([9.9, 19.9, 20, 30, DAY])
    ]
    records += [make_record(8, 50, id=""), make_record(9, 2 * DAY)]
    assert report("delivery_latency", publish_log=log, customer_records=records) == [
        (1, DAY_1, 3, 2, 9, 10, 10),
        (1, DAY_2, 1, 0, DAY - 20, DAY - 20, DAY - 20),
        (1, DAY_3, 0, 1, None, None, None),
    ]


def test_reconciliation_lists_only_ids_with_mismatched_counts(report):
    log = [
        make_attempt(1, 0),
        make_attempt(2, 0, record_id=8),
        make_attempt(3, 0, "FAILURE", record_id="007"),
    ]
    assert report(
        "delivery_reconciliation",
        publish_log=log,
        customer_records=make_records_with("id", ["7", "007", "007", "", None]),
        processed_ledger=make_file_rows("a", "X:ID", "x:7", "x:8", "x:", "x"),
    ) == [(1, "007", 0, 2, 0, -2, 2), (1, "8", 1, 0, 1, 1, -1)]


def test_backlog_includes_idle_days_and_can_be_negative(report):
    log = [
        make_attempt(1, 0),
        make_attempt(2, 0, record_id=""),
        make_attempt(3, 9 * DAY, "FAILURE"),
    ]
    ledger = make_file_rows("a", "ID:X", "7:x", "7:x", "8", ":x", day=DAY_3)
    assert report("etl_backlog", publish_log=log, processed_ledger=ledger) == [
        (1, DAY_1, 2, 0, 2),
        (1, DAY_2, 0, 0, 2),
        (1, DAY_3, 0, 3, -1),
    ]


def test_ledger_requires_case_sensitive_id_header(report):
    ledger = make_file_rows("a", " ", "X:ID\r", "x:7\r", "x") + make_file_rows(
        "b", "id", "7", first_seq=10
    )
    ledger += make_file_rows("c", "ID", "8", first_seq=20)
    assert report("scan_processed_ledger", processed_ledger=ledger) == [
        (2, 1, DAY_1, "7"),
        (3, 1, DAY_1, None),
        (21, 1, DAY_1, "8"),
    ]
    assert report("ledger_file_audit", processed_ledger=ledger) == [
        (1, DAY_1, "a", True, 2, 1),
        (1, DAY_1, "b", False, 1, 1),
    ]


def test_lateness_is_measured_against_max_preceding_timestamp(report):
    records = [make_record(*args) for args in enumerate([100, 100, 90, 95, 101])]
    assert report("late_arrival_report", customer_records=records) == [
        (1, 2, 3, 5, 10, 10)
    ]


def test_offset_audit_counts_gaps_and_messages_over_ten_seconds_late(report):
    fetched = [(5, 100), (5, 100), (6, 90), (8, 89.999999), (12, 200)]
    messages = [message(offset, seconds, None) for offset, seconds in fetched]
    audit = report("topic_offset_audit", topic_messages=messages)
    assert audit == [("customer_feed", 0, 5, 4, 1, 5, 12, 4, 2, 3, 1)]


def test_consumer_lag_counts_messages_and_offsets_as_of_hour_end(report):
    fetches = [
        (5, 0.5, HOUR),
        (5, 0.5, DAY),
        (9, 10, 3 * HOUR),
        (20, 3 * HOUR, 3 * HOUR - 90),
    ]
    rows = [
        (seq, "t", 0, offset, at(produced), at(fetched))
        for seq, (offset, produced, fetched) in enumerate(fetches)
    ]
    assert report("consumer_lag", topic_fetches=rows) == [
        ("t", 0, at(0), 2, 0, 9, None, None, 2, HOUR - 1),
        ("t", 0, at(HOUR), 0, 1, 9, 5, 4, 1, 2 * HOUR - 10),
        ("t", 0, at(3 * HOUR), 1, 2, 20, 20, 0, 0, None),
    ]


def test_reverting_to_earlier_values_creates_new_version(report):
    history = [(4, 0, "PERU"), (1, 5, "peru"), (2, 9, None), (3, 9, "Peru")]
    records = [
        make_record(seq, seconds, id="7", country=country)
        for seq, seconds, country in history
    ]
    null_fields = (None,) * 4
    assert report(
        "customer_change_history", customer_records=[*records, make_record(9, id="")]
    ) == [
        ("7", 1, *null_fields, "Peru", at(0), at(9), 2),
        ("7", 2, *null_fields, None, at(9), at(9), 1),
        ("7", 3, *null_fields, "Peru", at(9), None, 1),
    ]


def test_turnover_splits_at_midnight_and_reports_no_churn_after_idle_day(report):
    records = make_records_with("id", ["a", "", "", None], JUST_BEFORE_MIDNIGHT)
    records += make_records_with("id", ["a", "b"], DAY) + make_records_with(
        "id", [""], 3 * DAY
    )
    assert report("daily_customer_turnover", customer_records=records) == [
        (DAY_1, 2, 2, 0, 0, 2),
        (DAY_2, 2, 1, 1, 1, 3),
        (DAY_3 + timedelta(days=1), 1, 0, 1, 0, 3),
    ]


def test_histogram_normalizes_case_but_not_whitespace(report):
    records = make_records_with(
        "country", [None, "PERU", "", "peru", "peru "], JUST_BEFORE_MIDNIGHT
    )
    assert report("country_histogram", customer_records=records) == [
        (DAY_1, "", 1, 2),
        (DAY_1, "Peru", 2, 1),
        (DAY_1, "Peru ", 1, 4),
    ]


def test_country_rankings_break_ties_by_first_occurrence(report):
    records = make_records_with("country", [*"FEDCBAAA", None])
    least = [
        (1, "least", rank, country, 1, 0.125) for rank, country in enumerate("FEDCB", 1)
    ]
    most = [
        (1, "most", rank, country, 1, 0.125) for rank, country in enumerate("FEDC", 2)
    ]
    ranking = report("country_ranking_per_feed", customer_records=records)
    assert ranking == [*least, (1, "most", 1, "A", 3, 0.375), *most]


def test_spelling_variant_matching_ignores_punctuation_but_not_accents(report):
    records = make_records_with(
        "country", ["Vel-mor", "VELMOR", "Vélmor", "-", " peru", "Peru", "PERU"]
    )
    variants = report("country_spelling_variants", customer_records=records)
    assert variants == [(" Peru", 1, "Peru", 2), ("Velmor", 1, "Vel-mor", 1)]


def test_drift_uses_seven_day_lookback(report):
    records = make_records_with("country", "AA") + make_records_with(
        "country", "AACB", 7 * DAY
    )
    records += make_records_with("country", "A", 15 * DAY)
    drift = report("country_mix_drift", customer_records=records)
    assert drift == [(DAY_1 + timedelta(days=7), 4, 2, 0.5, "B", 0.25)]


def test_totals_distinguish_null_gender_from_subtotal(report):
    records = [
        make_record(1, id="7", gender="Male"),
        make_record(2, id="7"),
        make_record(3),
    ]
    by_gender = [(None, 2, 1), ("Male", 1, 1)]
    all_genders = [(None, 3, 1)]
    assert report("country_gender_totals", customer_records=records) == [
        (grouping_id, DAY_1 if grouping_id < 4 else None, None, *totals)
        for grouping_id in range(8)
        for totals in (all_genders if grouping_id % 2 else by_gender)
    ]


def test_totals_count_distinct_ids_in_every_grouping_set(report):
    records = [
        make_record(1, id="7", country="Peru", gender="Male"),
        make_record(2, id="7", country="PERU", gender="Male"),
        make_record(3, id="7", country="Peru"),
        make_record(4, DAY, id="7", country="Peru", gender="Male"),
        make_record(5, DAY, id="7"),
        make_record(6, DAY, id="007", country="Peru", gender="Male"),
        make_record(7),
    ]
    assert report("country_gender_totals", customer_records=records) == [
        (0, DAY_1, None, None, 1, 0),
        (0, DAY_1, "Peru", None, 1, 1),
        (0, DAY_1, "Peru", "Male", 2, 1),
        (0, DAY_2, None, None, 1, 1),
        (0, DAY_2, "Peru", "Male", 2, 2),
        (1, DAY_1, None, None, 1, 0),
        (1, DAY_1, "Peru", None, 3, 1),
        (1, DAY_2, None, None, 1, 1),
        (1, DAY_2, "Peru", None, 2, 2),
        (2, DAY_1, None, None, 2, 1),
        (2, DAY_1, None, "Male", 2, 1),
        (2, DAY_2, None, None, 1, 1),
        (2, DAY_2, None, "Male", 2, 2),
        (3, DAY_1, None, None, 4, 1),
        (3, DAY_2, None, None, 3, 2),
        (4, None, None, None, 2, 1),
        (4, None, "Peru", None, 1, 1),
        (4, None, "Peru", "Male", 4, 2),
        (5, None, None, None, 2, 1),
        (5, None, "Peru", None, 5, 2),
        (6, None, None, None, 3, 1),
        (6, None, None, "Male", 4, 2),
        (7, None, None, None, 7, 2),
    ]


DATA_QUALITY_RECORDS = [
    make_record(
        1, id="7", country="Peru", date_text="29/02/2020", ip_address="10.1.2.3"
    ),
    make_record(
        2, 5, id="007", country="PERU", date_text="29/02/2019", ip_address="10.1.2.3"
    ),
    make_record(3, id=" ", date_text="31/04/2023", ip_address="000.00.00.000"),
    make_record(4, date_text=""),
]


def test_empty_values_count_as_invalid_not_missing(report):
    quality = report("cleansing_quality_report", customer_records=DATA_QUALITY_RECORDS)
    assert quality == [(1, DAY_1, 4, 2, 1, 0, 3, 1, 1, 0.25)]
    assert report("rejected_value_patterns", customer_records=DATA_QUALITY_RECORDS) == [
        ("date", "", 1, 1, ""),
        ("date", "99/99/9999", 2, 1, "29/02/2019"),
        ("ip_address", "999.99.99.999", 1, 1, "000.00.00.000"),
    ]


def test_completeness_counts_nulls_and_blanks_separately(report):
    profile = report(
        "field_completeness_profile", customer_records=DATA_QUALITY_RECORDS
    )
    assert len(profile) == 8
    assert (DAY_1, "id", 4, 1, 1, 3, 1, 3) in profile
    assert (DAY_1, "date", 4, 0, 1, 4, 0, 10) in profile
    assert (DAY_1, "email", 4, 4, 0, 0, None, None) in profile


def test_shared_address_requires_at_least_two_ids(report):
    shared_addresses = report("shared_addresses", customer_records=DATA_QUALITY_RECORDS)
    assert shared_addresses == [("10.1.2.3", 2, 2, 1, at(0), at(5))]


def test_delivery_deduplication_is_null_safe(report):
    records = [
        make_record(2, 0, id="7"),
        make_record(1, DAY, id="7"),
        make_record(3, 0, id="7", email=""),
    ]
    deduplicated = report("drop_repeated_deliveries", customer_records=records)
    assert [(row[0], row[2], row[-1]) for row in deduplicated] == [
        (1, at(DAY), 2),
        (3, at(0), 1),
    ]


def test_daily_folder_reports_handle_concatenated_malformed_and_ignored_lines(report):
    concatenated_json = (
        '{"id":1,"Country":"Togo","gender":"Male"}{"id":2,"gender":"Female"},'
    )
    lines = make_file_rows(
        "a.json",
        concatenated_json,
        '{"id":"1","country":"Peru"}',
        "Male_ Males éMale (Male)",
        "",
    )
    lines += make_file_rows("b.JSON", concatenated_json, first_seq=10)
    file_key = (1, DAY_1, "a.json")
    assert report("daily_folder_audit", daily_lines=lines) == [(1, DAY_1, 4, 1, 1, 1)]
    assert report("count_word_matches", daily_lines=lines) == [(*file_key, 2, 1)]
    assert report("profile_per_file", daily_lines=lines) == [
        (*file_key, 2, 1, 2, "Togo", "Togo", 1, 0)
    ]
