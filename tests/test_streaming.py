"""Test streaming jobs with late data, restarts and replayed micro-batches.

All customer data and malformed input in this module is synthetic.
"""

import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedflow.operators.cleanse import cleanse_records
from feedflow.queries.monitoring import stream_dashboard_series
from feedflow.queries.sql import equivalent_sql
from feedflow.sources.publish_log import scan_publish_log
from feedflow.sources.tables import to_raw_records
from feedflow.storage.merge_table import MergeTable
from feedflow.streaming.consumer import Consumer, PayloadDeduplicator, ThroughputMeter
from feedflow.streaming.customers import DistinctCountEstimator
from feedflow.streaming.dashboard import DashboardSeries
from feedflow.streaming.dedupe import SeenKeys, SeenOffsets
from feedflow.streaming.deliveries import OverdueDeliveries
from feedflow.streaming.etl import IncrementalEtl
from feedflow.streaming.monitor import TopicProfiler
from feedflow.streaming.publishing import LivenessTracker, PublishSessions
from tests import odd_tables
from tests.support import (
    DAY,
    DAY_1,
    DAY_2,
    Inbox,
    make_arrow_table,
    assert_same_rows,
    at,
    make_attempt,
    get_data_file_mtimes,
    frame,
    simulate_crash_before_commit,
    message,
    make_record,
    collect_sorted_rows,
    run_sql,
)

# Transformation applied to each table's stream before a job consumes it.
STREAM_PREPROCESSORS = {
    "topic_messages": lambda stream: stream.filter("topic = 'customer_feed'"),
    "landing_lines": lambda stream: stream,
    "publish_log": scan_publish_log,
    "customer_records": lambda stream: cleanse_records(to_raw_records(stream)),
}


def run_with_restart_and_replay(spark, base_dir, job_class, *table_names):
    """Run a job on the edge-case tables in three interleaved chunks, with restarts and a replay."""
    rows_by_table = odd_tables.generate_tables()
    inboxes = {name: Inbox(spark, base_dir, name) for name in table_names}
    for chunk_index in range(3):
        job = job_class(spark, str(base_dir / "job"))
        streams = [
            STREAM_PREPROCESSORS[name](
                inboxes[name].deliver(*rows_by_table[name][chunk_index::3])
            )
            for name in table_names
        ]
        job.catch_up(*streams)
        if chunk_index == 1:
            frame,
    simulate_crash_before_commit(job)
    return job


def test_payloads_are_deduplicated_per_day_and_keep_a_source_offset(
    spark, odd_folder, tmp_path
):
    job = run_with_restart_and_replay(
        spark, tmp_path, PayloadDeduplicator, "topic_messages"
    )
    landed_rows = collect_sorted_rows(
        run_sql(odd_folder, equivalent_sql("consume_topic_to_landing"))
    )
    candidate_rows = {
        (sent_at.date(), payload, *position)
        for *position, sent_at, payload in landed_rows
    }
    deduplicated_rows = collect_sorted_rows(job.read())
    assert set(deduplicated_rows) <= candidate_rows
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in candidate_rows}
    )


def test_distinct_count_estimates_survive_restarts(spark, odd_folder, tmp_path):
    job = run_with_restart_and_replay(
        spark, tmp_path, DistinctCountEstimator, "customer_records"
    )
    exact_counts = run_sql(odd_folder, equivalent_sql("customer_profile_report"))
    # Sketches are exact at such low cardinality.
    assert_same_rows(job.read(), exact_counts.select(range(4)))


def test_inactive_feed_becomes_stale_without_new_input(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "publish_log")
    for attempt in (make_attempt(9, 100, "FAILURE"), make_attempt(2, 500)):
        tracker = LivenessTracker(spark, str(tmp_path / "job"))
        tracker.catch_up(scan_publish_log(inbox.deliver(attempt)))
    assert collect_sorted_rows(tracker.liveness(at(110))) == [
        (1, "7", "FAILURE", at(100), 10, "Streaming Now")
    ]
    assert collect_sorted_rows(tracker.liveness(at(111)), "liveness") == [
        ("Not Streaming Now",)
    ]


def test_late_events_merge_sessions_across_days(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "publish_log")
    job = PublishSessions(spark, str(tmp_path / "job"))
    continuous_times = range(-20, 2 * DAY + 20, 10)
    isolated_times = [2 * DAY + 30, 2 * DAY + 41]
    in_session_times = [5, 5_000, DAY + 7_000]
    bridging_times = [2 * DAY + 20]
    for batch_times in (
        [*continuous_times, *isolated_times],
        in_session_times,
        bridging_times,
    ):
        job.catch_up(
            scan_publish_log(
                inbox.deliver(*(make_attempt(0, seconds) for seconds in batch_times))
            )
        )
    assert collect_sorted_rows(job.read(), "started_at", "ended_at", "attempts") == [
        (at(-20), at(2 * DAY + 30), len(continuous_times) + 5),
        (at(2 * DAY + 41), at(2 * DAY + 41), 1),
    ]


def test_arrival_confirms_delivery_between_send_and_deadline_inclusive(spark, tmp_path):
    delays = {"early": -0.000001, "at once": 0, "in time": 20, "late": 20.000001}
    log_inbox = Inbox(spark, tmp_path, "publish_log")
    record_inbox = Inbox(spark, tmp_path, "customer_records")
    job = OverdueDeliveries(spark, str(tmp_path / "job"))
    sends = [
        make_attempt(seq, 3_590, record_id=record_id)
        for seq, record_id in enumerate(delays)
    ]
    job.catch_up(scan_publish_log(log_inbox.deliver(*sends)), record_inbox.stream())
    assert job.read().count() == 4
    arrivals = [
        make_record(0, 3_590 + delay, id=record_id)
        for record_id, delay in delays.items()
    ]
    job.catch_up(scan_publish_log(log_inbox.stream()), record_inbox.deliver(*arrivals))
    assert collect_sorted_rows(job.read(), "id") == [("early",), ("late",)]


@pytest.mark.parametrize(
    ("first", "deadline"),
    [("both", 20), ("sends", 20), ("records", 20), ("records", 7)],
)
def test_overdue_deliveries_match_brute_force_on_edge_cases(
    spark, tmp_path, dense_sampling, first, deadline
):
    # Timestamps span an hour boundary, and the id distribution is heavily skewed.
    rng = random.Random(0)
    ids = ["busy"] * 8 + ["a", "b", "c", "", None]
    send_events, arrival_events = (
        [
            (rng.choice([1, 2, None]), rng.choice(ids), rng.choice(times))
            for _ in range(300)
        ]
        for times in (range(3_400, 3_800), [n / 2 for n in range(6_800, 7_600)])
    )
    send_events, arrival_events = (
        send_events + send_events[:30],
        arrival_events + arrival_events[:30],
    )
    sends = [
        make_attempt(seq, ts, record_id=rid or "", feed_id=fid)
        for seq, (fid, rid, ts) in enumerate(send_events)
    ]
    sends += [
        (-1, 1, DAY_1, None),
        (-2, 1, DAY_1, " "),
        (-3, 1, DAY_1, "[id]=a:SUCCESS:"),
    ]
    arrivals = [
        make_record(0, ts, id=rid, feed_id=fid) for fid, rid, ts in arrival_events
    ]

    log_inbox = Inbox(spark, tmp_path, "publish_log")
    record_inbox = Inbox(spark, tmp_path, "customer_records")
    first_batch = (
        sends if first != "records" else [],
        arrivals if first != "sends" else [],
    )
    second_batch = (
        sends if first == "records" else [],
        arrivals if first == "sends" else [],
    )
    for log_rows, record_rows in (first_batch, second_batch):
        job = OverdueDeliveries(spark, str(tmp_path / "job"), deadline)
        job.catch_up(
            scan_publish_log(log_inbox.deliver(*log_rows)),
            record_inbox.deliver(*record_rows),
        )

    def is_overdue(feed_id, record_id, sent_at):
        delays = [
            ts - sent_at
            for fid, rid, ts in arrival_events
            if (fid, rid) == (feed_id, record_id) and fid is not None
        ]
        return record_id and not any(0 <= delay <= deadline for delay in delays)

    assert collect_sorted_rows(job.read(), "seq") == [
        (seq,) for seq, send in enumerate(send_events) if is_overdue(*send)
    ]


def test_crash_after_storing_arrivals_loses_no_sends(spark, tmp_path, monkeypatch):
    log_inbox = Inbox(spark, tmp_path, "publish_log")
    record_inbox = Inbox(spark, tmp_path, "customer_records")
    job = OverdueDeliveries(spark, str(tmp_path / "job"))
    original_load = MergeTable.load
    job.catch_up(
        scan_publish_log(log_inbox.stream()),
        record_inbox.deliver(make_record(0, 3_605, id="1")),
    )
    sends = scan_publish_log(
        log_inbox.deliver(*(make_attempt(n, 3_590, record_id=n) for n in (1, 2, 3)))
    )

    def load_then_fail(*args):
        original_load(*args)
        raise OSError("made-up stop")

    monkeypatch.setattr(MergeTable, "load", load_then_fail)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        job.catch_up(
            sends,
            record_inbox.deliver(
                make_record(1, 3_595, id="2"), make_record(2, 3_585, id="3")
            ),
        )
    monkeypatch.undo()
    assert collect_sorted_rows(
        job.catch_up(sends, record_inbox.stream()).read(), "seq"
    ) == [(3,)]


def test_legacy_arrivals_stored_under_previous_slot_still_confirm_deliveries(
    spark, tmp_path
):
    log_inbox = Inbox(spark, tmp_path, "publish_log")
    record_inbox = Inbox(spark, tmp_path, "customer_records")
    job = OverdueDeliveries(spark, str(tmp_path / "job"))
    job.catch_up(
        scan_publish_log(log_inbox.stream()),
        record_inbox.deliver(make_record(0, id="other")),
    )
    # State in the legacy format for records that arrived at 21 and 38 seconds.
    slot = int(at(0).timestamp()) // 20
    hour = int(at(0).timestamp()) // 3_600
    legacy_state = make_arrow_table(
        "feed_id bigint, id string, slot bigint, hour bigint, "
        "last_in_slot timestamp, first_in_next timestamp",
        [(1, "7", slot, hour, None, at(21)), (1, "7", slot + 1, hour, at(38), None)],
    )
    (state_dir,) = (tmp_path / "job" / "arrivals").glob("loads-*")
    pq.write_table(legacy_state, state_dir / "older.parquet")

    sends = log_inbox.deliver(
        *(make_attempt(seconds, seconds) for seconds in (0, 1, 22, 38, 39))
    )
    job.catch_up(scan_publish_log(sends), record_inbox.stream())
    assert collect_sorted_rows(job.read(), "seq") == [(0,), (39,)]


def test_consumer_quarantines_invalid_values_and_ingests_late_messages(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "topic_messages")
    consumer = Consumer(spark, str(tmp_path / "job"))
    consumer.catch_up(inbox.deliver(message(1, 0, b"a\nb"), message(2, 0, None)))
    late_message = message(4, -900 * DAY, b"")
    consumer.catch_up(
        inbox.deliver(message(1, 0, b"a\nb"), message(3, 0, b"\xff"), late_message)
    )
    assert collect_sorted_rows(consumer.read(), "offset_no", "payload") == [
        (1, "a\nb"),
        (4, ""),
    ]
    quarantined_rows = collect_sorted_rows(
        consumer.set_aside(), "offset_no", "outcome", "raw_value"
    )
    assert quarantined_rows == [(2, "null", None), (3, "undecodable", b"\xff")]


def test_replayed_batch_does_not_duplicate_stored_or_rejected_records(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "topic_messages")
    job = TopicProfiler(spark, str(tmp_path / "job"))
    job.catch_up(
        inbox.deliver(
            message(1, 0, {"id": 7, "country": "PERU"}), message(2, 0, b"oops")
        )
    )
    frame,
    simulate_crash_before_commit(job)
    job.catch_up(inbox.deliver(message(3, 0, {"id": 7})))
    assert collect_sorted_rows(job.daily.read(), "offset_no", "country") == [
        (1, "Peru"),
        (3, None),
    ]
    assert collect_sorted_rows(job.rejected.read(), "offset_no", "message_value") == [
        (2, b"oops")
    ]
    assert len({file.parent for file in get_data_file_mtimes(job.daily.path)}) == 1


@pytest.mark.parametrize("job_class", [Consumer, PayloadDeduplicator, TopicProfiler])
def test_duplicates_are_dropped_regardless_of_lateness(spark, tmp_path, job_class):
    inbox = Inbox(spark, tmp_path, "topic_messages")
    job = job_class(spark, str(tmp_path / "job"))
    old_message = message(63, -3_000 * DAY, {"id": 7})
    job.catch_up(inbox.deliver(old_message, message(2**50, 3_000 * DAY, {"id": 7})))
    rows_before = collect_sorted_rows(job.read())
    assert (
        len(rows_before) == 2
        and collect_sorted_rows(job.catch_up(inbox.deliver(old_message)).read())
        == rows_before
    )


def test_gaps_between_seen_offsets_remain_unseen(spark, tmp_path, capsys):
    def make_offsets_df(*offsets):
        return frame(
            spark,
            "partition_no bigint, offset_no bigint",
            [(0, offset) for offset in offsets],
        )

    seen_offsets = SeenOffsets(spark, str(tmp_path))
    seen_offsets.remember(make_offsets_df(-1, 0, 2, 63, 64, 2**40), 0)
    unseen_df = seen_offsets.unseen(make_offsets_df(*range(-2, 4), 62, 63, 64, 65, 65))
    assert collect_sorted_rows(unseen_df, "offset_no") == [
        (-2,),
        (1,),
        (3,),
        (62,),
        (65,),
    ]
    unseen_df.explain("formatted")
    assert "In(span, [-1,0])" in capsys.readouterr().out


def test_seen_keys_lookup_pushes_down_batch_day_filter(spark, tmp_path, capsys):
    schema = "day date, key string"
    seen_keys = SeenKeys(spark, str(tmp_path), schema)
    seen_keys.remember(frame(spark, schema, [(DAY_1, "a"), (DAY_2, "b")]), 0)
    unseen_df = seen_keys.unseen(frame(spark, schema, [(DAY_2, "a"), (DAY_2, "b")]))
    assert collect_sorted_rows(unseen_df) == [(DAY_2, "a")]
    unseen_df.explain("formatted")
    assert f"EqualTo(day,{DAY_2})" in capsys.readouterr().out


def test_ledger_header_applies_regardless_of_batch_order(spark, tmp_path):
    log_inbox, record_inbox, ledger_inbox = (
        Inbox(spark, tmp_path, name)
        for name in ("publish_log", "customer_records", "processed_ledger")
    )
    job = DashboardSeries(spark, str(tmp_path / "job"))

    def ingest_and_read_series(lines_by_seq):
        ledger_stream = ledger_inbox.deliver(
            *((seq, 1, DAY_1, "a.dat", line) for seq, line in lines_by_seq.items())
        )
        job.catch_up(
            scan_publish_log(log_inbox.stream()),
            to_raw_records(record_inbox.stream()),
            ledger_stream,
        )
        return collect_sorted_rows(job.read(DAY_1), "series", "label", "total")

    assert ingest_and_read_series({20: "7:a", 21: "8:", 22: "9"}) == []
    assert ingest_and_read_series({10: "ID:b"}) == [("processed", None, 3)]
    simulate_crash_before_commit(job)
    assert ingest_and_read_series({5: "c:ID:ID\r", 1: " "}) == [("processed", None, 2)]
    assert ingest_and_read_series({2: "id"}) == []


@pytest.mark.parametrize("resumable", [False, True])
def test_missing_ledger_yields_no_processed_series(
    spark, odd_folder, tmp_path, resumable
):
    job_dir = str(tmp_path / "job") if resumable else None
    series_df = stream_dashboard_series(
        spark,
        odd_folder,
        day=DAY_1,
        ledger_tables=str(tmp_path / "none"),
        folder=job_dir,
    )
    assert set(collect_sorted_rows(series_df, "report_date", "series")) == {
        (DAY_1, "country"),
        (DAY_1, "status"),
    }


def test_restart_without_input_writes_nothing(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "landing_lines")
    job = IncrementalEtl(spark, str(tmp_path / "job"))
    job.catch_up(
        inbox.deliver((1, 1, at(DAY - 0.5), "a", "{}"), (2, 1, at(DAY), "a", "{}"))
    )
    original_mtimes = get_data_file_mtimes(job.daily.path)
    assert len({file.parent for file in original_mtimes}) == 2
    job.catch_up(inbox.stream())
    job.catch_up(inbox.deliver((3, 1, at(0), "b", " ")))
    assert get_data_file_mtimes(job.daily.path) == original_mtimes


def test_running_job_calls_handler_for_each_batch(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "topic_messages")
    batch_sizes = {}

    def record_batch_size(batch_df, batch_id):
        batch_sizes[batch_id] = batch_df.count()

    stream = inbox.deliver(message(1, 0, b"a"), message(2, 0, b"b"))
    query = ThroughputMeter(spark, str(tmp_path / "job"), record_batch_size).start(
        stream
    )
    try:
        query.processAllAvailable()
        inbox.deliver(message(3, 0, b"c"))
        deadline = time.monotonic() + 60
        while len(batch_sizes) < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == {0: 2, 1: 1}
