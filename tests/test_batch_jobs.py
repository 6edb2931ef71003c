"""Test the persisted output of the batch jobs, including after reruns.

All customers and malformed inputs are synthetic test data.
"""

import json
import math

import pytest

from feedflow.plans import etl, maintenance
from feedflow.plans.current_customers import CurrentCustomers
from feedflow.plans.gated_etl import GatedEtl
from feedflow.plans.monitor import Monitor
from feedflow.plans.quarantine import QuarantineRelease
from feedflow.plans.repair import DailyRepair
from feedflow.queries.daily_folders import compact_daily_files, scan_daily_partition
from feedflow.queries.monitoring import monitor_snapshot
from feedflow.schemas import CLEAN_FIELDS
from feedflow.sources.daily import daily_dataset
from feedflow.storage.partitioned import PartitionedDataset
from tests.support import (
    DAY,
    DAY_1,
    DAY_2,
    at,
    make_attempt,
    get_data_file_mtimes,
    frame,
    make_log_df,
    make_record,
    make_records_df,
    collect_sorted_rows,
    run_sql,
)

VALID_LINE = json.dumps(
    {"id": 7, "date": "4/11/2021", "ip_address": "192.0.2.3", "country": "PERU"}
)


def landed(spark, *lines):
    return frame(
        spark,
        "landing_lines",
        [(seq, 1, at(0), "a", line) for seq, line in enumerate(lines)],
    )


def daily_lines(spark, day, *lines):
    rows = [(seq, 1, day, "a.json", line) for seq, line in enumerate(lines)]
    return frame(spark, "daily_lines", rows)


def test_cleansing_appends_one_json_file_per_run_and_day(spark, tmp_path):
    daily = daily_dataset(spark, str(tmp_path / "daily"))
    etl.cleanse_and_append(landed(spark, "", " \r"), daily)
    assert not (tmp_path / "daily").exists()
    for _ in range(2):
        etl.cleanse_and_append(landed(spark, *[VALID_LINE] * 20).repartition(4), daily)
    files = list(get_data_file_mtimes(tmp_path / "daily" / f"ingest_date={DAY_1}"))
    assert len(files) == 2
    record = json.loads(files[0].read_text().splitlines()[0])
    assert (record["id"], record["date"], record["country"]) == (
        "7",
        "2021-11-04",
        "Peru",
    )


def test_corrected_line_is_removed_from_quarantine(spark, tmp_path):
    daily = daily_dataset(spark, str(tmp_path / "daily"))
    quarantine = etl.quarantine_dataset(spark, str(tmp_path / "quarantine"))
    etl.cleanse_with_quarantine(landed(spark, VALID_LINE, "{}\r"), daily, quarantine)
    assert collect_sorted_rows(quarantine.read(), "line", "reasons") == [
        ("{}\r", "no_id,bad_date,bad_ip")
    ]
    etl.cleanse_with_quarantine(
        landed(spark, VALID_LINE, VALID_LINE), daily, quarantine
    )
    assert collect_sorted_rows(daily.read(), "seq", "country") == [
        (0, "Peru"),
        (1, "Peru"),
    ]
    assert collect_sorted_rows(quarantine.read()) == []


@pytest.fixture
def stop_before_appending(monkeypatch):
    """Make jobs fail just before appending a batch, until the patch is undone."""

    def raise_os_error(*_):
        raise OSError("made-up stop")

    monkeypatch.setattr(PartitionedDataset, "append_once", raise_os_error)
    return monkeypatch


def test_interrupted_quarantine_release_recovers_without_data_loss(
    spark, tmp_path, stop_before_appending
):
    padded_line = json.dumps(
        {"id": 8, "date": "\t2020-02-29", "ip_address": "10.1.2.3\n"}
    )
    missing_id_line = json.dumps({"date": "2020-02-29", "ip_address": "10.1.2.3"})
    job = QuarantineRelease(spark, str(tmp_path))
    etl.cleanse_with_quarantine(
        landed(spark, VALID_LINE, padded_line, missing_id_line),
        job.daily,
        job.quarantine,
    )
    with pytest.raises(OSError, match="made-up stop"):
        job.run()
    stop_before_appending.undo()
    for _ in range(2):
        QuarantineRelease(spark, str(tmp_path)).run()
    assert collect_sorted_rows(job.daily.read(), "seq", "date") == [
        (0, "2021-11-04"),
        (1, "2020-02-29"),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "seq", "reasons", "line") == [
        (2, "no_id", missing_id_line)
    ]


def test_gated_etl_defers_lines_two_to_ten_seconds_after_publish(
    spark, tmp_path, stop_before_appending, caplog
):
    attempts = [make_attempt(age, 100 - age, feed_id=age) for age in (1, 2, 10, 11)]
    log_df = make_log_df(spark, [*attempts, make_attempt(50, 500, feed_id=11)])
    rows = [
        (feed_id, feed_id, at(0), "a", VALID_LINE) for feed_id in (1, 2, 10, 11, 99)
    ]
    rows += [(100 + i, 11, at(101), "b", VALID_LINE) for i in range(21)]
    lines_df = frame(spark, "landing_lines", rows)
    job = GatedEtl(spark, str(tmp_path))
    with pytest.raises(OSError, match="made-up stop"):
        job.run(log_df, lines_df, at(100))
    stop_before_appending.undo()
    caplog.clear()
    with caplog.at_level("INFO", logger="feedflow"):
        job.run(log_df, lines_df, at(101))

    expected_releases = [
        (1, at(100), 1, True),
        (10, at(101), 11, True),
        (11, at(100), 11, True),
    ]
    expected_releases += [(100 + i, at(101), 12, i < 20) for i in range(21)]
    assert (
        collect_sorted_rows(
            job.releases.read(), "seq", "run_at", "age_seconds", "previewed"
        )
        == expected_releases
    )
    assert collect_sorted_rows(job.daily.read(), "seq") == [
        row[:1] for row in expected_releases
    ]
    assert (99, at(101), None, False) in collect_sorted_rows(job.gates.read())
    assert (
        "ip_address: string" in caplog.text
        and caplog.text.count('"country":"Peru"') == 23
    )


@pytest.mark.parametrize(
    "calls",
    [
        [[100, 120, 140]],
        [[100], [120], [140]],
        [[100, 100], [], [100, 120, 140], [140]],
    ],
)
def test_gated_etl_edge_cases_match_for_batched_and_separate_runs(
    spark, tmp_path, dense_sampling, calls
):
    # The lines are synthetic. Feed 1 is deferred on the first run, and feed 2 on the second.
    attempts = [
        make_attempt(1, 95),
        make_attempt(2, 119),
        make_attempt(3, 50, feed_id=2),
        make_attempt(4, 115, feed_id=2),
    ]
    # Feed 3's timestamps are out of order, so its last log line is not its most recent.
    attempts += [
        make_attempt(5, 139, feed_id=3),
        make_attempt(6, 95, feed_id=3),
        make_attempt(7, 0, feed_id=None),
    ]
    attempts += [(8, 4, DAY_1, "no stamp"), (9, 4, DAY_1, None), make_attempt(2, 119)]
    rows = [(100 + i, 1, at(110 if i % 2 else 0), "a", VALID_LINE) for i in range(50)]
    rows += [
        (seq, 2, at(seconds), "a", VALID_LINE)
        for seq, seconds in {21: 100, 20: 101, 22: 141}.items()
    ]
    rows += [
        (30, 3, at(130), "a", "{"),
        (31, 3, at(130), "a", "{"),
        (32, 3, None, "a", VALID_LINE),
    ]
    rows += [
        (40, 4, at(0), "a", VALID_LINE),
        (50, 5, at(120), "a", VALID_LINE),
        (60, None, at(0), "a", "{}"),
    ]
    rows += [(1, 1, at(0), "a", " "), (2, 1, at(0), "a", None), (3, 6, at(0), "a", "")]
    log_df = make_log_df(spark, attempts)
    lines_df = frame(spark, "landing_lines", rows)
    job = GatedEtl(spark, str(tmp_path))
    for run_times in calls:
        job.run(log_df, lines_df, [at(seconds) for seconds in run_times])

    expected_releases = [(20, at(140), 25, True, 2), (21, at(100), 50, True, 0)]
    expected_releases += [(30, at(140), 45, True, 2), (31, at(140), 45, True, 2)]
    expected_releases += [(100 + i, at(120), 1, i < 20, 1) for i in range(50)]
    assert collect_sorted_rows(job.releases.read().drop("feed_id")) == expected_releases
    assert collect_sorted_rows(job.daily.read(), "seq") == [
        row[:1] for row in expected_releases
    ]
    expected_gates = [
        (feed_id, at(seconds))
        for feed_id in (None, 1, 2, 3, 4)
        for seconds in (100, 120, 140)
    ]
    assert collect_sorted_rows(job.gates.read(), "feed_id", "run_at") == [
        *expected_gates,
        (5, at(120)),
        (5, at(140)),
    ]


def test_gated_etl_releases_duplicate_seq_only_in_earliest_eligible_run(
    spark, tmp_path
):
    # Feed 1's gate is open on both runs, and feed 2's only on the second.
    log_df = make_log_df(spark, [make_attempt(1, 0), make_attempt(2, 95, feed_id=2)])
    keys = [(1, 1), (1, 2), (2, 2), (2, 2), (None, 1)]
    lines_df = frame(
        spark, "landing_lines", [(*key, at(0), "a", VALID_LINE) for key in keys]
    )
    job = GatedEtl(spark, str(tmp_path))
    run_times = [100, 120]
    job.run(log_df, lines_df, [at(seconds) for seconds in run_times])

    expected_releases = [
        (None, 1, at(100)),
        (None, 1, at(120)),
        (1, 1, at(100)),
        *[(2, 2, at(120))] * 2,
    ]
    assert (
        collect_sorted_rows(job.releases.read(), "seq", "feed_id", "run_at")
        == expected_releases
    )
    assert collect_sorted_rows(job.daily.read(), "seq", "feed_id") == keys[:-1]


def test_preview_logs_schema(spark, caplog):
    with caplog.at_level("INFO", logger="feedflow"):
        etl.preview_batches(landed(spark, VALID_LINE))
    assert "ip_address: string" in caplog.text


def test_export_overwrites_only_its_partition_and_preserves_raw_lines(spark, tmp_path):
    maintenance.export_days(daily_lines(spark, DAY_1, "old"), str(tmp_path))
    maintenance.export_days(daily_lines(spark, DAY_2, "kept"), str(tmp_path))
    lines = ["\N{BYTE ORDER MARK}{}", "a\rb", "{}{}", "{}{}"]
    export = maintenance.export_days(daily_lines(spark, DAY_1, *lines), str(tmp_path))
    assert collect_sorted_rows(export.read()) == [
        *((DAY_1, line) for line in sorted(lines)),
        (DAY_2, "kept"),
    ]


@pytest.mark.parametrize("limit", [1, 3, 10_000])
def test_compaction_preserves_text_and_bounds_file_count(spark, odd_folder, limit):
    report_df = compact_daily_files(spark, odd_folder, lines_per_file=limit)
    expected_sql = r"""
        SELECT folder_date, count(DISTINCT (feed_id, file_name)), count(*),
            sum(length(regexp_replace(line, '\r$', '')))::BIGINT
        FROM daily_lines
        WHERE file_name LIKE '%.json' AND regexp_matches(line, '[^ \t\r]')
        GROUP BY folder_date
    """
    assert collect_sorted_rows(report_df.drop("files_after")) == collect_sorted_rows(
        run_sql(odd_folder, expected_sql)
    )
    for line_count, file_count in collect_sorted_rows(
        report_df, "line_count", "files_after"
    ):
        assert (
            math.ceil(line_count / limit)
            <= file_count
            <= 2 * math.ceil(line_count / limit)
        )


def test_compaction_is_idempotent(spark, tmp_path):
    lines_df = daily_lines(spark, DAY_1, "a\r", "b", "b")
    for _ in range(2):
        compacted = maintenance.compact_days(lines_df, str(tmp_path), lines_per_file=2)
    assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(
        lines_df.drop("file_name")
    )


def test_daily_scan_reads_only_requested_partition(spark, odd_folder):
    files = scan_daily_partition(spark, odd_folder, day=DAY_1).inputFiles()
    assert files and all(f"folder_date={DAY_1}" in file for file in files)


def test_daily_scan_does_not_rewrite_other_existing_partitions(
    spark, odd_folder, tmp_path
):
    scan_daily_partition(spark, odd_folder, day=DAY_1, folder=str(tmp_path))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    other_mtimes = {
        file: mtime
        for file, mtime in initial_mtimes.items()
        if str(DAY_2) not in str(file)
    }
    assert (
        scan_daily_partition(spark, odd_folder, day=DAY_2, folder=str(tmp_path)).count()
        > 0
    )
    assert (
        other_mtimes and other_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    )


def test_repair_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    repair = DailyRepair(spark, str(tmp_path))
    malformed_lines = [f"{VALID_LINE} oops {VALID_LINE}", "]"]
    repair.run(
        daily_lines(spark, DAY_1, f"{VALID_LINE},{VALID_LINE},\r", *malformed_lines)
    )
    assert collect_sorted_rows(repair.set_aside.read(), "seq", "line") == list(
        enumerate(malformed_lines, start=1)
    )
    first_run_rows = collect_sorted_rows(repair.repaired.read(), *CLEAN_FIELDS)
    assert len(first_run_rows) == 3

    (file,) = get_data_file_mtimes(tmp_path / "repaired")
    repair.run(daily_lines(spark, DAY_1, *file.read_text().splitlines()))
    assert collect_sorted_rows(repair.repaired.read(), *CLEAN_FIELDS) == first_run_rows
    assert collect_sorted_rows(repair.set_aside.read()) == []


def test_archive_is_fully_overwritten(spark, tmp_path):
    for date_text in ("1/2/2020", "soon"):
        records_df = make_records_df(spark, [make_record(1, date_text=date_text)])
        archive = maintenance.archive_by_month(records_df, str(tmp_path))
    assert collect_sorted_rows(archive.read(), "record_month", "ingest_date") == [
        ("unknown", DAY_1)
    ]


def test_customer_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    old_batch = [
        make_record(9, 0, id="7", email="old@mail.example"),
        make_record(3, 0, id="8", country="PERU"),
    ]
    new_batch = [
        make_record(1, DAY, id="7", email="new@mail.example"),
        make_record(2, DAY, id="7"),
    ]
    for batch in (new_batch, old_batch, new_batch, old_batch):
        CurrentCustomers(spark, str(tmp_path)).upsert(make_records_df(spark, batch))
    customers_df = CurrentCustomers(spark, str(tmp_path)).read()
    assert collect_sorted_rows(
        customers_df, "id", "email", "country", "first_seen", "last_seen", "last_seq"
    ) == [
        ("7", None, None, at(0), at(DAY), 2),
        ("8", None, "Peru", at(0), at(0), 3),
    ]


def test_monitor_overwrites_only_refreshed_days_in_report_and_series(spark, tmp_path):
    monitor = Monitor(spark, str(tmp_path), stale_after=60)
    records = [make_record(1, 0, country="Peru"), make_record(2, DAY, country="Togo")]
    log_df = make_log_df(spark, [make_attempt(1, 0), make_attempt(2, DAY)])
    monitor.refresh(log_df, make_records_df(spark, records))
    rerun_log_df = make_log_df(spark, [make_attempt(3, DAY, "FAILURE")])
    monitor.refresh(rerun_log_df, make_records_df(spark, []), as_of=at(DAY + 60))

    assert collect_sorted_rows(
        monitor.report.read(), "report_date", "liveness", "failed", "records"
    ) == [
        (DAY_1, "Not Streaming Now", 0, 1),
        (DAY_2, "Streaming Now", 1, 0),
    ]
    expected_statuses = [(1, DAY_1, "SUCCESS", 1), (1, DAY_2, "FAILURE", 1)]
    assert collect_sorted_rows(monitor.status_series.read()) == expected_statuses
    assert collect_sorted_rows(monitor.country_series.read()) == [(1, DAY_1, "Peru", 1)]


def test_monitor_treats_missing_inputs_as_empty(spark, tmp_path):
    frame(spark, "publish_log", [make_attempt(1, 0)]).write.parquet(
        f"{tmp_path}/publish_log.parquet"
    )
    report_df = monitor_snapshot(spark, str(tmp_path))
    assert collect_sorted_rows(
        report_df, "published", "processed", "etl_started", "records"
    ) == [(1, 0, False, 0)]
