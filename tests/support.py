"""Helpers for building small inputs and comparing results."""

import json
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from feedflow import examples
from feedflow.queries import catalog
from feedflow.schemas import TABLE_SCHEMAS
from feedflow.sources.publish_log import scan_publish_log
from feedflow.sources.tables import to_raw_records

DAY_1, DAY_2, DAY_3 = (date(2024, 3, day) for day in (1, 2, 3))
DAY = 86_400

# All catalog queries. Those that require a date are replaced by their version in `examples`.
QUERIES = {name: getattr(examples, name, query) for name, query in catalog().items()}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds):
    """Return the UTC timestamp `seconds` after the start of `DAY_1`."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def log_line(record_id, status, seconds):
    return f"[id]={record_id}:{status}:{at(seconds):%Y%m%d%H%M%S}"


def make_attempt(seq, seconds, status="SUCCESS", record_id=7, feed_id=1):
    """Build a `publish_log` row."""
    return (seq, feed_id, at(seconds).date(), log_line(record_id, status, seconds))


def make_record(seq, seconds=0, **fields):
    """Build a `customer_records` row."""
    return {"seq": seq, "feed_id": 1, "ingest_ts": at(seconds), **fields}


def message(offset, seconds, value, partition=0):
    """Build a `topic_messages` row, serializing a dict value as JSON."""
    value = json.dumps(value).encode() if isinstance(value, dict) else value
    return (offset, partition, "customer_feed", at(seconds), 0, None, value)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. `schema` is a DDL string or a table name."""
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(",")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_records_df(spark, rows):
    return to_raw_records(frame(spark, "customer_records", rows))


def make_log_df(spark, rows):
    return scan_publish_log(frame(spark, "publish_log", rows))


def write_tables(folder, **tables):
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate an expression over a `value` column and return the results in input order."""
    df = frame(spark, f"n bigint, value {data_type}", enumerate(values))
    result = df.select("n", expression.alias("result")).toArrow().sort_by("n")
    return result["result"].to_pylist()


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).arrow().read_all()


def assert_same_rows(actual, expected):
    def to_multiset(result):
        return Counter(
            tuple(
                f"{value:.10g}" if isinstance(value, float) else value for value in row
            )
            for row in collect_sorted_rows(result)
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def get_data_file_mtimes(folder):
    """Map each data file under `folder` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


class Inbox:
    """A streaming source directory for one input table, populated one file at a time."""

    def __init__(self, spark, folder, table):
        self._spark, self._table = spark, table
        self._folder = Path(folder) / f"{table}_inbox"
        self._folder.mkdir()

    def deliver(self, *rows):
        """Write the rows to a new Parquet file and return a streaming DataFrame over the directory."""
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(self._table, rows), self._folder / f"{file_index}.parquet"
        )
        return self.stream()

    def stream(self):
        return self._spark.readStream.schema(TABLE_SCHEMAS[self._table]).parquet(
            str(self._folder)
        )


def simulate_crash_before_commit(job):
    """Delete the latest checkpoint commit, as if the job crashed between writing and committing a batch."""
    commits_dir = Path(job.folder) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
