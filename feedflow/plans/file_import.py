"""Import of a feed's existing text files into the input tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.schemas import TABLE_SCHEMAS
from feedflow.sources.tables import Tables
from feedflow.sources.text_files import read_documents, read_lines

# Maps each line-based table to (source file metadata column, target date column).
_DATE_COLUMNS_BY_TABLE = {
    "publish_log": ("file_date", "log_date"),
    "processed_ledger": ("file_date", "ledger_date"),
    "daily_lines": ("file_date", "folder_date"),
    "landing_lines": ("modified_at", "landed_at"),
}

IMPORTABLE_TABLES = ("source_documents", *_DATE_COLUMNS_BY_TABLE)


def import_files(
    tables: Tables, table_name: str, path: str, feed_id: int, file_glob: str = "*"
) -> None:
    """Append the files under `path` whose name matches `file_glob` to a table, as one feed's rows.

    Logs, ledgers and daily files must have their date in the file name or directory name.
    """
    if table_name == "source_documents":
        df = read_documents(tables.spark, path, feed_id, file_glob)
    else:
        source_col, target_col = _DATE_COLUMNS_BY_TABLE[table_name]
        last_seq = (
            tables.read(table_name, optional=True).agg(F.max("seq")).first()[0] or 0
        )
        missing_date_error = F.raise_error(
            F.concat(F.lit("no yyyyMMdd in the path of "), "file_name")
        )
        df = read_lines(tables.spark, path, file_glob).withColumns(
            {
                "seq": F.col("seq") + last_seq,
                "feed_id": F.lit(feed_id),
                target_col: F.coalesce(source_col, missing_date_error),
            }
        )
    df.to(StructType.fromDDL(TABLE_SCHEMAS[table_name])).write.mode("append").parquet(
        tables.path(table_name)
    )
