"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import duckdb
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns or are awkward to reference.
CONFLICTING_COLUMNS = [
    "text_hash",
    "_working",
    "_WORKING_hash",
    "size",
    "label",
    "begin",
    "rank",
    "a",
    "a.b",
]


def words(seed, count):
    """Generate `count` random words, deterministic for a given seed and nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgé", k=rng.randint(4, 9))) for _ in range(count)]


def make_text(seed, count):
    return " ".join(words(seed, count))


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs or a dict."""
    return frame(
        spark, DOCUMENTS_SCHEMA, rows.items() if isinstance(rows, dict) else rows
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(None if name == "size" else name) for name in CONFLICTING_COLUMNS}
    )


def assert_conflicting_columns_preserved(df):
    for row in (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    ):
        assert list(row) == [
            None if name == "size" else name for name in CONFLICTING_COLUMNS
        ]


def run_corpus_sql(corpus_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "labels", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        return connection.sql(query).arrow().read_all()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]
