"""Test column expressions on boundary cases."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from feedflow.functions import cleansing, log_lines, text, times
from feedflow.functions.columns import floor_div
from tests.support import evaluate


def assert_expression_cases(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_country_is_title_cased_at_spaces_only(spark):
    cases = {
        "north KOREA": "North Korea",
        "USA": "Usa",
        "guinea-BISSAU": "Guinea-bissau",
        "åland  ØST ": "Åland  Øst ",
        "a\tB\N{NO-BREAK SPACE}C": "A\tb\N{NO-BREAK SPACE}c",
        "": "",
        None: None,
    }
    assert_expression_cases(spark, cleansing.normalize_country("value"), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_day_first_dates(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "23/03/2018": "2018-03-23",
        "5/6/2018": "2018-06-05",
        "29/2/0400": "0400-02-29",
    }
    invalid_dates = [
        "29/02/1900",
        "23/03/18",
        "23/03/2018 x",
        "2018-03-23",
        "1/1/0000",
        "",
        None,
    ]
    iso_date = cleansing.format_iso_date(cleansing.parse_day_first_date("value"))
    assert_expression_cases(
        spark, iso_date, {**valid_cases, **dict.fromkeys(invalid_dates)}
    )


def test_is_ipv4_accepts_only_canonical_octets_up_to_255(spark):
    octets = [str(number) for number in range(300)] + ["00", "01", "001", "-1", "٣", ""]
    cases = {f"1.{octet}.2.{octet}": octet in map(str, range(256)) for octet in octets}
    assert_expression_cases(spark, cleansing.is_ipv4("value"), cases)


def test_invalid_ip_addresses_are_replaced_with_placeholder(spark):
    invalid_ips = [
        "10.1.2",
        "1.2.3.4.5",
        "1.2.3.4\n",
        " 1.2.3.4",
        "0x1.2.3.4",
        "",
        None,
    ]
    cases = {"0.0.0.0": "0.0.0.0", **dict.fromkeys(invalid_ips, "000.00.00.000")}
    assert_expression_cases(spark, cleansing.sanitize_ipv4("value"), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsing_matches_python_datetime(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)

    def try_make_datetime(*parts):
        try:
            return datetime(*parts, tzinfo=UTC)
        except ValueError:
            return None

    cases = {
        "{:04}{:02}{:02}{:02}{:02}{:02}".format(*parts): try_make_datetime(*parts)
        for year in (0, 1, 1582, 1900, 2000, 2023, 2024, 9999)
        for month in range(14)
        for day in (0, 1, 10, 28, 29, 30, 31, 32, 39, 62)
        for time_of_day in (
            (0, 0, 0),
            (2, 30, 0),
            (23, 59, 59),
            (24, 0, 0),
            (1, 60, 0),
            (1, 0, 60),
        )
        for parts in [(year, month, day, *time_of_day)]
    }
    malformed = dict.fromkeys(
        ["2024030112000", "20240301120000\n", "２0240301120000", "", None]
    )
    assert_expression_cases(
        spark, times.parse_publish_stamp("value"), {**cases, **malformed}
    )


def test_timestamps_and_dates_use_utc_and_truncate_fractional_seconds(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 999_999, UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    format_cases = {ts: f"{ts:%Y%m%d%H%M%S}" for ts in timestamps}
    assert_expression_cases(
        spark, times.format_publish_stamp("value"), format_cases, "timestamp"
    )
    assert_expression_cases(
        spark, times.utc_day("value"), {ts: ts.date() for ts in timestamps}, "timestamp"
    )


def test_elapsed_seconds_are_signed_and_include_whole_days(spark):
    cases = {date(2024, 2, 28): 86_405, date(2024, 3, 1): -86_395}
    now = times.instant(datetime(2024, 3, 1, 0, 0, 5))
    assert_expression_cases(
        spark, times.elapsed_seconds(times.end_of_day("value"), now), cases, "date"
    )


def test_liveness_and_gate_boundaries(spark):
    ages = [-1, 1, 2, 10, 11, 86_405, None]
    expected_liveness = ["Streaming Now"] * 4 + ["Not Streaming Now"] * 3
    expected_gate_open = [True, True, False, False, True, True, None]
    assert (
        evaluate(spark, log_lines.liveness("value"), ages, "bigint")
        == expected_liveness
    )
    assert (
        evaluate(spark, log_lines.gate_open("value"), ages, "bigint")
        == expected_gate_open
    )


def test_log_line_has_three_fields_even_with_null_id(spark):
    line = log_lines.format_log_line("value", F.lit("FAILURE"), F.lit("20240301000000"))
    cases = {"7": "[id]=7:FAILURE:20240301000000", None: "[id]=:FAILURE:20240301000000"}
    assert_expression_cases(spark, line, cases)


def test_count_word_matches_whole_words_only(spark):
    cases = {
        'Female Male "Male" male Males': 2,
        "Male,Male Male": 3,
        "MaleMale _Male Male7 éMale ٣Male": 0,
        "\N{MATHEMATICAL BOLD CAPITAL A}Male Male\N{MATHEMATICAL BOLD CAPITAL A}": 0,
        "😀Male😀": 1,
    }
    assert_expression_cases(spark, text.count_word("value", "Male"), cases)


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    cases = {number: number // 60 for number in (0, 59, 60, -1, -60, -61, 2**62 + 59)}
    assert_expression_cases(spark, floor_div("value", 60), cases, "bigint")
