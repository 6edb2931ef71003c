"""Test the messages the producer sends to the topic and the entries it writes to the publish log.

All customer records and malformed inputs in these tests are synthetic.
"""

import json

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedflow.plans.producer import IncompletePublish, Producer
from feedflow.queries.producing import republish_failed_records
from feedflow.reports.publishing import find_failure_streaks
from feedflow.sources.topic import (
    ENVELOPE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka,
    to_kafka,
)
from tests.support import (
    DAY,
    DAY_1,
    DAY_2,
    at,
    make_attempt,
    get_data_file_mtimes,
    frame,
    log_line,
    make_record,
    make_records_df,
    collect_sorted_rows,
    write_tables,
)


class FlakyTopic:
    """Topic wrapper that raises an error on the specified write and delegates all others."""

    def __init__(self, topic, failing_write, error):
        self.topic = topic
        self.failing_write = failing_write
        self.error = error
        self.writes = 0

    def send(self, messages, write_id):
        self.writes += 1
        if self.writes == self.failing_write:
            raise self.error
        return self.topic.send(messages, write_id)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topics"), "people")


@pytest.fixture
def producer(spark, tmp_path, topic):
    return Producer.in_folder(spark, str(tmp_path), topic)


def read_topic_messages(topic):
    return topic.spark.read.schema(ENVELOPE_SCHEMA).parquet(
        topic.path, recursiveFileLookup=True
    )


def collect_log_entries(producer):
    """Return (feed_id, log_date, line) for every publish attempt, in log order."""
    return [
        row[1:]
        for row in collect_sorted_rows(
            producer.log.read(), "seq", "feed_id", "log_date", "line"
        )
    ]


def test_sends_objects_without_keys_and_logs_all_elements_in_order(
    spark, producer, topic
):
    elements = [
        {"id": 9, "extra": {"a": [None]}, "email": None},
        "deleted",
        {"id": "a:b"},
        {},
    ]
    documents = [
        (1, 4, at(5.9), json.dumps(elements, indent=2)),
        (2, 4, at(6), '[{"id": 1}, {'),
    ]
    producer.publish_documents(frame(spark, "source_documents", documents))

    sent = collect_sorted_rows(
        read_topic_messages(topic), "offset_no", "topic", "message_key", "message_value"
    )
    assert [json.loads(row[3]) for row in sent] == [elements[0], *elements[2:]]
    assert {row[1:3] for row in sent} == {("people", None)}
    outcomes = [(9, "SUCCESS"), ("", "FAILURE"), ("a:b", "SUCCESS"), ("", "SUCCESS")]
    assert collect_log_entries(producer) == [
        (4, DAY_1, log_line(*outcome, 5)) for outcome in outcomes
    ]
    assert ("a:b", "SUCCESS") in collect_sorted_rows(
        producer.log.read(), "id", "status"
    )
    assert collect_sorted_rows(
        producer.unreadable.read(), "document_id", "verdict"
    ) == [(2, "unreadable")]


def test_publish_overwrites_log_only_for_affected_feeds_and_days(spark, producer):
    first_batch = [(feed, feed, at(0), '[{"id": 1}]') for feed in (1, 2, 3)] + [
        (4, 1, at(DAY), "[{}]")
    ]
    producer.publish_documents(frame(spark, "source_documents", first_batch))
    second_batch = [(5, 1, at(9), '[{"id": 2}]'), (6, 2, at(9), "[]")]
    producer.publish_documents(frame(spark, "source_documents", second_batch))
    assert collect_log_entries(producer) == [
        (3, DAY_1, log_line(1, "SUCCESS", 0)),
        (1, DAY_1, log_line(2, "SUCCESS", 9)),
        (1, DAY_2, log_line("", "SUCCESS", DAY)),
    ]


def test_publish_is_idempotent_per_run_id(spark, producer, topic):
    documents_df = frame(
        spark, "source_documents", [(1, 1, at(0), '[{"id": 1}, {"id": 2}]')]
    )
    for run_id in ("monday", "monday", "again"):
        producer.publish_documents(documents_df, run_id)
    offsets = collect_sorted_rows(
        read_topic_messages(topic), "partition_no", "offset_no"
    )
    assert len(offsets) == len(set(offsets)) == 4
    assert len(collect_log_entries(producer)) == 2


def test_rerun_without_documents_clears_day_partition(spark, tmp_path, producer):
    lines = [make_attempt(1, 0), make_attempt(2, 0, feed_id=2), make_attempt(3, DAY)]
    producer.log.import_lines(frame(spark, "publish_log", lines))
    other_day_mtimes = get_data_file_mtimes(
        tmp_path / "publish_log" / f"log_date={DAY_2}"
    )
    for _ in range(2):
        producer.rerun_day(
            frame(spark, "source_documents", [(1, 1, at(DAY), "[{}]")]), DAY_1
        )
        assert collect_sorted_rows(producer.log.read(), "line") == [
            (log_line(7, "SUCCESS", DAY),)
        ]
    assert (
        get_data_file_mtimes(tmp_path / "publish_log" / f"log_date={DAY_2}")
        == other_day_mtimes
    )
    assert spark.read.parquet(f"{tmp_path}/publish_log").count() == 1


def test_failed_write_marks_its_records_failed_and_later_writes_continue(
    spark, tmp_path, topic
):
    flaky_topic = FlakyTopic(
        topic, failing_write=2, error=ConnectionError("made-up outage")
    )
    producer = Producer.in_folder(spark, str(tmp_path), flaky_topic, writes=3)
    records_df = make_records_df(
        spark, [make_record(seq, seconds=seq, id=str(seq)) for seq in range(30)]
    )
    attempts = collect_sorted_rows(
        producer.publish_records(records_df), "source_no", "status", "message"
    )

    statuses = [status for _, status, _ in attempts]
    assert statuses[0] == statuses[-1] == "SUCCESS" and statuses.count("FAILURE") == 10
    sent = sorted(text.encode() for _, status, text in attempts if status == "SUCCESS")
    assert [
        value
        for (value,) in collect_sorted_rows(read_topic_messages(topic), "message_value")
    ] == sent
    assert [
        line.split(":")[1] for *_, line in collect_log_entries(producer)
    ] == statuses


def test_configuration_error_is_not_logged_as_outage(spark, tmp_path, topic):
    misconfigured_topic = FlakyTopic(
        topic, failing_write=1, error=AnalysisException("no such connector")
    )
    producer = Producer.in_folder(spark, str(tmp_path), misconfigured_topic)
    with pytest.raises(AnalysisException):
        producer.publish_records(make_records_df(spark, [make_record(1)]))
    assert collect_log_entries(producer) == []


def test_republish_appends_to_log_and_resolves_failure(spark, tmp_path):
    lines = [make_attempt(1, 0, "FAILURE"), make_attempt(2, 1, "FAILURE", record_id=8)]
    newer_document = (1, 9, at(5), '[{"id": 7, "v": 2}, {"id": "7", "v": 3}]')
    documents = [newer_document, (2, 1, at(4), '[{"id": 7}]')]
    folder = write_tables(tmp_path, publish_log=lines, source_documents=documents)
    topic = FolderTopic(spark, f"{folder}/topics")

    def republish(seconds):
        outcomes_df = republish_failed_records(
            spark, folder, sent_at=at(seconds), folder=folder
        )
        return collect_sorted_rows(
            outcomes_df, "id", "failed_seq", "resent", "element_no"
        )

    assert republish(60) == [("7", 1, True, 1), ("8", 2, False, None)]
    assert republish(90) == [("8", 2, False, None)]
    assert collect_sorted_rows(read_topic_messages(topic), "message_value") == [
        (b'{"id":"7","v":3}',)
    ]
    expected = [line for *_, line in lines] + [log_line(7, "SUCCESS", 60)]
    log = Producer.in_folder(spark, folder, topic).log
    assert [line for (line,) in collect_sorted_rows(log.read(), "line")] == sorted(
        expected
    )


def test_incomplete_publish_raises_and_retry_sends_only_missing_records(
    spark, tmp_path, topic
):
    flaky_topic = FlakyTopic(
        topic, failing_write=1, error=ConnectionError("made-up outage")
    )
    producer = Producer.in_folder(spark, str(tmp_path), flaky_topic, writes=2)
    documents = [(n, 1, at(10 * n), f'[{{"id": {n}}}]') for n in (1, 2)]
    documents_df = frame(spark, "source_documents", documents)
    with pytest.raises(IncompletePublish, match="repeat run monday"):
        producer.publish_documents(documents_df, "monday")
    assert collect_sorted_rows(producer.log.read(), "id", "status") == [
        ("1", "FAILURE"),
        ("2", "SUCCESS"),
    ]

    producer.publish_documents(documents_df, "monday")
    assert collect_sorted_rows(producer.log.read(), "id", "status") == [
        ("1", "SUCCESS"),
        ("2", "SUCCESS"),
    ]
    assert collect_sorted_rows(read_topic_messages(topic), "message_value") == [
        (b'{"id":1}',),
        (b'{"id":2}',),
    ]


def test_input_errors_and_cancellations_are_not_logged_as_outages(
    spark, tmp_path, topic, producer
):
    failing_col = F.when(F.col("seq") > 0, F.raise_error("made-up damage")).otherwise(
        "Ada"
    )
    records_df = make_records_df(spark, [make_record(1)]).repartition(1)
    with pytest.raises(Exception, match="made-up damage"):
        producer.publish_records(records_df.withColumn("first_name", failing_col))
    cancelled_topic = FlakyTopic(
        topic, 1, PySparkException("[SPARK_JOB_CANCELLED] made up")
    )
    with pytest.raises(PySparkException, match="CANCELLED"):
        Producer.in_folder(spark, str(tmp_path), cancelled_topic).publish_records(
            records_df
        )
    assert collect_log_entries(producer) == []


def test_corrected_document_is_removed_from_unreadable_table(spark, producer):
    malformed_documents = [(feed, feed, at(0), "[{") for feed in (1, 2)]
    producer.publish_documents(frame(spark, "source_documents", malformed_documents))
    producer.publish_documents(
        frame(spark, "source_documents", [(1, 1, at(0), "[{}]")])
    )
    assert collect_sorted_rows(producer.unreadable.read(), "document_id") == [(2,)]


def test_log_file_count_does_not_grow_with_feed_count(spark, tmp_path, producer):
    documents = [(feed, feed, at(feed % 2 * DAY), "[{}, 1]") for feed in range(300)]
    producer.publish_documents(frame(spark, "source_documents", documents))
    assert (
        len(collect_log_entries(producer)) == 600
        and len(get_data_file_mtimes(tmp_path / "publish_log")) == 2
    )


def test_numbers_are_sent_and_logged_verbatim(spark, producer, topic):
    element = (
        '{"id":12345678.5,"n":[1.10,0.0001,1e400,{"exact":1234567890.123456789012}]}'
    )
    producer.publish_documents(
        frame(spark, "source_documents", [(1, 1, at(0), f"[{element}]")])
    )
    assert collect_sorted_rows(read_topic_messages(topic), "message_value") == [
        (element.encode(),)
    ]
    assert collect_log_entries(producer) == [
        (1, DAY_1, log_line("12345678.5", "SUCCESS", 0))
    ]


def test_failure_streak_report_runs_on_producer_log(spark, producer, dense_sampling):
    body = json.dumps([{"id": 1}] * 20 + [None] * 15 + [{"id": 1}] * 20 + [None])
    producer.publish_documents(frame(spark, "source_documents", [(1, 1, at(0), body)]))
    streaks_df = find_failure_streaks(producer.log.read())
    assert collect_sorted_rows(streaks_df, "failures", "recovered") == [
        (1, False),
        (15, True),
    ]


def test_kafka_topic_does_not_resend_acknowledged_writes(spark, tmp_path, monkeypatch):
    save_calls = []
    kafka_topic = KafkaTopic(spark, "broker.example:9092", receipts=str(tmp_path))
    messages_df = spark.sql(
        "SELECT struct(1) AS origin, now() AS message_ts, X'' AS message_value"
    )
    monkeypatch.setattr(DataFrameWriter, "save", lambda _: save_calls.append(1))
    for write_id in ("monday-0", "monday-0", "monday-1"):
        assert kafka_topic.send(messages_df, write_id).acknowledged.count() == 1
    assert len(save_calls) == 2


def test_kafka_round_trip_preserves_origin_and_timestamp(spark, producer, topic):
    producer.publish_records(
        make_records_df(spark, [make_record(5, DAY - 0.000001, id='a"b')])
    )
    envelopes_df = read_topic_messages(topic)
    broker_columns = {
        "key": F.lit(None).cast("binary"),
        "topic": F.lit("people"),
        "partition": F.lit(0),
        "offset": F.lit(0).cast("long"),
        "timestamp": F.lit(at(DAY + 5)),
        "timestampType": F.lit(0),
    }
    kafka_df = to_kafka(envelopes_df).withColumns(broker_columns)
    assert from_kafka(kafka_df).dtypes == envelopes_df.dtypes
    assert from_kafka(kafka_df).first().origin == envelopes_df.first().origin
    assert collect_sorted_rows(from_kafka(kafka_df), "message_ts") == [
        (at(DAY - 0.000001),)
    ]
    no_headers_df = from_kafka(kafka_df.withColumn("headers", F.slice("headers", 1, 0)))
    assert collect_sorted_rows(no_headers_df, "origin", "message_ts") == [
        (None, at(DAY + 5))
    ]
