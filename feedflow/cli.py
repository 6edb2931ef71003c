"""Run a feed's stages, import its files, or run any query by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedflow.config import Settings
from feedflow.functions.times import instant
from feedflow.pipeline import Pipeline
from feedflow.plans.file_import import IMPORTABLE_TABLES, import_files
from feedflow.plans.producer import IncompletePublish
from feedflow.queries import catalog
from feedflow.session import build_session
from feedflow.sources.tables import Tables
from feedflow.sources.text_files import read_documents

# Parsers for query parameter values, keyed by the parameter's type annotation.
_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedflow").setLevel(logging.INFO)
    if options.command == "list":
        sys.stdout.write("".join(sorted(map(_describe, catalog().values()))))
        return
    try:
        if "config" in options:
            options.settings = Settings.load(options.config)
        if getattr(options, "preview", False):
            options.settings = replace(options.settings, preview=True)
        if options.command == "query":
            options.parameters = _parse_query_parameters(
                catalog()[options.name], options.set
            )
    except (OSError, ValueError) as error:
        parser.error(str(error))
    try:
        options.action(spark or build_session(f"feedflow {options.command}"), options)
    except IncompletePublish as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, needs_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if needs_config:
            subparser.add_argument(
                "--config", required=True, help="TOML file with the settings"
            )
        return subparser

    run_cmd = add_command("run", _run)
    publish_cmd = add_command("publish", _publish)
    for cmd in (run_cmd, publish_cmd):
        cmd.add_argument("documents", help="file or folder of JSON arrays")
        cmd.add_argument("--feed", type=int, default=1, help="feed that they belong to")
        cmd.add_argument(
            "--run-id", help="name of the run; repeat it to resume after a stop"
        )
        cmd.add_argument("--at", type=_utc_time, help="send time; by default now")
    publish_cmd.add_argument(
        "--rerun", action="store_true", help="clear the day's log of all feeds"
    )

    stage_cmds = (
        add_command("consume", _consume),
        add_command("cleanse", _cleanse),
        add_command("follow", _follow),
    )
    for cmd in (run_cmd, *stage_cmds):
        cmd.add_argument(
            "--preview", action="store_true", help="show each batch's first rows"
        )
    monitor_cmd = add_command("monitor", _monitor)
    series_cmd = add_command("series", _series)
    series_cmd.add_argument(
        "--live", action="store_true", help="those that `follow` keeps current"
    )
    for cmd in (monitor_cmd, series_cmd, add_command("export", _export)):
        cmd.add_argument(
            "--day", type=date.fromisoformat, help="one day instead of all"
        )
    for cmd in (
        monitor_cmd,
        add_command("status", _status),
        add_command("gate", _gate),
    ):
        cmd.add_argument(
            "--as-of", type=_utc_time, help="time to judge at; by default now"
        )

    import_cmd = add_command("import", _import, needs_config=False)
    import_cmd.add_argument("table", choices=IMPORTABLE_TABLES)
    import_cmd.add_argument("path", help="file or folder to read")
    import_cmd.add_argument(
        "--names", default="*", help="pattern that file names must match"
    )
    import_cmd.add_argument(
        "--feed", type=int, default=1, help="feed that the files belong to"
    )

    query_cmd = add_command("query", _query, needs_config=False)
    query_cmd.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="see `list`"
    )
    query_cmd.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    query_cmd.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    for cmd in (import_cmd, query_cmd):
        cmd.add_argument("--tables", required=True, help="folder of the input tables")

    subparsers.add_parser("list", help="List the queries with their parameters.")
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run documents through the producer, consumer, cleansing and monitoring stages."""
    sent_at = options.at or datetime.now(UTC)
    documents = _load_documents(spark, options, sent_at)
    _show(Pipeline(spark, options.settings).run(documents, options.run_id))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the documents' records to the topic and log every attempt."""
    producer = Pipeline(spark, options.settings).producer
    sent_at = options.at or datetime.now(UTC)
    documents = _load_documents(spark, options, sent_at)
    if options.rerun:
        attempts = producer.rerun_day(documents, sent_at.date(), options.run_id)
    else:
        attempts = producer.publish_documents(documents, options.run_id)
    _show(attempts.groupBy("status").count())


def _load_documents(
    spark: SparkSession, options: argparse.Namespace, sent_at: datetime
) -> DataFrame:
    documents = read_documents(spark, options.documents, options.feed)
    return documents.withColumn("received_at", instant(sent_at))


def _consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new messages from the topic, then stop."""
    Pipeline(spark, options.settings).consume()


def _cleanse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cleanse newly ingested records and append them to the daily dataset, then stop."""
    Pipeline(spark, options.settings).cleanse()


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the consumer, cleansing and live monitoring streams until one of them terminates."""
    queries = Pipeline(spark, options.settings).follow()
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild and show the daily report."""
    as_of = options.as_of or datetime.now(UTC)
    _show(Pipeline(spark, options.settings).report(options.day, as_of))


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the latest days of the live report maintained by `follow`."""
    report = Pipeline(spark, options.settings).live_report(options.as_of)
    _show(report.orderBy("report_date", "feed_id", ascending=[False, True]))


def _series(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the stored data series for the status and country charts."""
    series = Pipeline(spark, options.settings).series(options.day, options.live)
    _show(series.orderBy("report_date", "series", "total", ascending=False))


def _gate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the age of each feed's last publish and whether its gate is open (no send imminent)."""
    _show(Pipeline(spark, options.settings).gates(options.as_of).orderBy("feed_id"))


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each day's records to one consolidated export."""
    print(Pipeline(spark, options.settings).export(options.day).path)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a feed's existing text files to an input table."""
    tables = Tables(spark, options.tables)
    import_files(tables, options.table, options.path, options.feed, options.names)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a folder of input tables."""
    result_df = catalog()[options.name](spark, options.tables, **options.parameters)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _describe(query: Callable) -> str:
    parameters = "".join(
        (
            f" {param.name}=..."
            if param.default is param.empty
            else f" [{param.name}={param.default}]"
        )
        for param in _get_keyword_parameters(query).values()
    )
    return (
        f"{query.__name__}{parameters}\n    {inspect.getdoc(query).splitlines()[0]}\n"
    )


def _get_keyword_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param for param in parameters if param.kind is param.KEYWORD_ONLY
    }


def _parse_query_parameters(
    query: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    keyword_params = _get_keyword_parameters(query)
    values = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in keyword_params:
            raise ValueError(f"{query.__name__} has no parameter '{name}'")
        values[name] = _PARSERS[
            keyword_params[name].annotation.removesuffix(" | None")
        ](text)
    for name, param in keyword_params.items():
        if param.default is param.empty and name not in values:
            raise ValueError(f"{query.__name__} needs --set {name}=...")
    return values


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)
