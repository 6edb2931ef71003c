"""End-to-end tests for the pipeline and CLI, from input files to reports."""

import json
import time

import pytest
from pyspark.sql import functions as F

from feedflow.cli import main
from feedflow.config import Settings
from feedflow.pipeline import Pipeline
from feedflow.plans.producer import IncompletePublish
from feedflow.queries import catalog
from feedflow.queries.producing import run_feed_end_to_end
from feedflow.sources.text_files import read_lines
from feedflow.sources.topic import FolderTopic
from tests.support import (
    DAY,
    DAY_1,
    DAY_2,
    at,
    get_data_file_mtimes,
    frame,
    log_line,
    simulate_crash_before_commit,
    collect_sorted_rows,
    write_tables,
)

# Synthetic customer records.
CUSTOMERS = [
    {
        "id": 1,
        "country": "TOGO",
        "gender": "Male",
        "date": "4/11/2021",
        "ip_address": "10.1.2",
    },
    {"id": 2, "country": "peru", "gender": "Female"},
    "deleted",
]
REPORT_COLUMNS = (
    "report_date",
    "succeeded",
    "failed",
    "records",
    "distinct_ids",
    "most_frequent_country",
)
ZERO_INTERVALS = {"consume_every": 0, "cleanse_every": 0, "monitor_every": 0}


def documents(spark, document_id=1, seconds=0):
    return frame(
        spark,
        "source_documents",
        [(document_id, 1, at(seconds), json.dumps(CUSTOMERS))],
    )


def test_restart_between_stages_does_not_change_results(spark, tmp_path):
    def new_pipeline():
        return Pipeline(spark, Settings(str(tmp_path)))

    new_pipeline().producer.publish_documents(documents(spark), run_id="first")
    new_pipeline().consume()
    simulate_crash_before_commit(new_pipeline().consumer)
    new_pipeline().cleanse()
    simulate_crash_before_commit(new_pipeline().etl)
    report_df = new_pipeline().run(documents(spark), run_id="first")
    assert collect_sorted_rows(report_df, *REPORT_COLUMNS) == [
        (DAY_1, 2, 1, 2, 2, "Togo")
    ]

    first_day_mtimes = get_data_file_mtimes(tmp_path / "monitor")
    report_df = new_pipeline().run(documents(spark, 2, DAY), run_id="second")
    assert collect_sorted_rows(report_df, *REPORT_COLUMNS) == [
        (day, 2, 1, 2, 2, "Togo") for day in (DAY_1, DAY_2)
    ]
    assert first_day_mtimes.items() < get_data_file_mtimes(tmp_path / "monitor").items()


@pytest.fixture
def failing_topic(monkeypatch):
    """Inject a task failure into every FolderTopic write until the patch is undone."""
    original_envelopes = FolderTopic._envelopes

    def failing_envelopes(*args):
        return original_envelopes(*args).withColumn(
            "topic", F.raise_error("made up").cast("string")
        )

    monkeypatch.setattr(FolderTopic, "_envelopes", failing_envelopes)
    return monkeypatch


def test_resumed_run_delivers_all_records_after_write_failure(
    spark, tmp_path, failing_topic
):
    tables_dir = write_tables(
        tmp_path, source_documents=[(1, 1, at(0), json.dumps(CUSTOMERS))]
    )
    with pytest.raises(IncompletePublish):
        run_feed_end_to_end(spark, tables_dir, folder=f"{tmp_path}/feed")
    failing_topic.undo()
    report_df = run_feed_end_to_end(spark, tables_dir, folder=f"{tmp_path}/feed")
    assert collect_sorted_rows(report_df, *REPORT_COLUMNS) == [
        (DAY_1, 2, 1, 2, 2, "Togo")
    ]


def test_cli_exits_with_error_when_publish_fails(spark, tmp_path, failing_topic):
    (tmp_path / "customers.txt").write_text(json.dumps(CUSTOMERS))
    (tmp_path / "feed.toml").write_text(f'root = "{tmp_path}/feed"')
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "publish",
                f"{tmp_path}/customers.txt",
                "--config",
                f"{tmp_path}/feed.toml",
            ],
            spark,
        )


def test_live_series_match_monitor_after_restart_and_late_ledger(spark, tmp_path):
    tables_dir = f"{tmp_path}/tables"
    pipeline = Pipeline(
        spark, Settings(str(tmp_path), ledger_tables=tables_dir, **ZERO_INTERVALS)
    )

    def process_available_data():
        queries = pipeline.follow()
        try:
            for query in queries:
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()

    pipeline.producer.publish_documents(documents(spark))
    process_available_data()
    pipeline.producer.publish_documents(documents(spark, 2, DAY))
    lines = [(seq, 1, DAY_1, "ids.dat", line) for seq, line in enumerate(["ID", "1"])]
    frame(spark, "processed_ledger", lines).write.parquet(
        f"{tables_dir}/processed_ledger.parquet"
    )
    process_available_data()

    assert collect_sorted_rows(pipeline.report(), "report_date", "processed") == [
        (DAY_1, 1),
        (DAY_2, 0),
    ]
    assert collect_sorted_rows(pipeline.live_report(), "report_date", "processed") == [
        (DAY_1, 1),
        (DAY_2, 0),
    ]
    assert collect_sorted_rows(pipeline.series(live=True)) == collect_sorted_rows(
        pipeline.series()
    )
    assert len(collect_sorted_rows(pipeline.series(DAY_1, live=True))) == 5


def test_running_streams_process_newly_published_records(spark, tmp_path):
    pipeline = Pipeline(
        spark, Settings(str(tmp_path), cleanse_every=1, monitor_every=1)
    )
    queries = pipeline.follow()
    expected = [(DAY_1, 2, 1, 2, 2, "Togo")]
    try:
        pipeline.producer.publish_documents(documents(spark))
        deadline, report = time.monotonic() + 120, None
        while report != expected and time.monotonic() < deadline:
            for query in queries:
                query.processAllAvailable()
            report = collect_sorted_rows(pipeline.live_report(), *REPORT_COLUMNS)
    finally:
        for query in queries:
            query.stop()
    assert report == expected


def test_cli_produces_report_and_export_from_source_file(spark, tmp_path, capsys):
    source_path = tmp_path / "customers.txt"
    config_path = tmp_path / "feed.toml"
    source_path.write_text(json.dumps(CUSTOMERS, indent=1))
    config_path.write_text(f'root = "{tmp_path}/feed"\nstale_after = 60\n')
    for command in (
        ["publish", str(source_path), "--at", "2024-03-01T01:00:00+01:00"],
        ["gate", "--as-of", "2024-03-01T00:01:01"],
        ["consume", "--preview"],
        ["cleanse", "--preview"],
        ["monitor", "--day", str(DAY_1), "--as-of", "2024-03-01T00:01:00"],
        ["series", "--day", str(DAY_1)],
        ["export", "--day", str(DAY_1)],
    ):
        main([*command, "--config", str(config_path)], spark)

    stdout = capsys.readouterr().out.replace(" ", "")
    gate_row = "|1|61|true|"
    landing_row = '|{"id":2,"country":"peru"'
    cleansed_row = "|Togo|2021-11-04|"
    for expected in (
        gate_row,
        landing_row,
        cleansed_row,
        "|StreamingNow|",
        "|status|SUCCESS|2|",
    ):
        assert expected in stdout
    (export_path,) = (tmp_path / "feed" / "export").rglob("part-*")
    first_record, _ = sorted(
        map(json.loads, export_path.read_text().splitlines()), key=lambda row: row["id"]
    )
    assert first_record == {
        "id": "1",
        "gender": "Male",
        "country": "Togo",
        "date": "2021-11-04",
        "ip_address": "000.00.00.000",
    }


def test_existing_text_files_can_be_imported_and_monitored(spark, tmp_path):
    files = {
        "logs/20240301_log.dat": f"{log_line(1, 'SUCCESS', 9)}\r\n{log_line(2, 'FAILURE', 5)}\r\n",
        "out/20240301_ids.dat": "STATUS:ID\nDONE:1\n",
        "out/Customers_20240301/part-0-12345678-a (1+1).json": '{"id":"1","Country":"Togo"}',
        "out/Customers_20240301/part-1.json": '{"id":2,"country":"Peru"},\n',
        "out/Customers_20240301/notes.txt": '{"id":3}\n',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    tables_args = ["--tables", str(tmp_path / "tables")]
    for feed in ("1", "2"):
        main(
            ["import", "publish_log", f"{tmp_path}/logs", "--feed", feed, *tables_args],
            spark,
        )
    main(
        [
            "import",
            "processed_ledger",
            f"{tmp_path}/out",
            "--names",
            "*.dat",
            *tables_args,
        ],
        spark,
    )
    main(
        ["import", "daily_lines", f"{tmp_path}/out/Customers_20240301", *tables_args],
        spark,
    )
    as_of_args = ["--set", "as_of=2024-03-01T00:00:15"]
    main(
        [
            "query",
            "monitor_snapshot",
            *as_of_args,
            "--output",
            f"{tmp_path}/report",
            *tables_args,
        ],
        spark,
    )

    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted_rows(
        report_df,
        "feed_id",
        "liveness",
        "latest_published_at",
        "processed",
        *REPORT_COLUMNS,
    ) == [
        (1, "Streaming Now", at(5), 1, DAY_1, 1, 1, 2, 2, "Togo"),
        (2, "Streaming Now", at(5), 0, DAY_1, 1, 1, 0, 0, None),
    ]


def test_read_lines_preserves_order_across_file_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "b.txt").write_text("\n".join(map(str, range(500, 3_000))))
    (tmp_path / "a.txt").write_text("\n".join(map(str, range(500))) + "\n")
    lines = collect_sorted_rows(read_lines(spark, str(tmp_path)), "seq", "line")
    assert [int(line) for _, line in lines] == list(range(3_000))


def test_overwrite_job_requires_day_argument(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "rerun_publish_day", "--tables", str(tmp_path)])
    assert "needs --set day=" in capsys.readouterr().err


def test_list_command_shows_every_query_with_description(capsys):
    main(["list"])
    listing = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in listing[::2]] == sorted(catalog())


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ('root = "x"\nstale = 1', "unknown settings: stale"),
        ('topic = "x"', "'root' is required"),
    ],
)
def test_config_errors_name_the_invalid_setting(tmp_path, capsys, settings, complaint):
    (tmp_path / "feed.toml").write_text(settings)
    with pytest.raises(SystemExit):
        main(["consume", "--config", str(tmp_path / "feed.toml")])
    assert complaint in capsys.readouterr().err
