"""Helpers for running vectorized functions on Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedflow.storage import filesystem
from feedflow.storage.scratch import create_scratch_folder

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]

# Vectorized code needs about 20x the batch size in memory, and is fastest if that fits in CPU cache.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_configured_app_ids: set[str] = set()


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)
    app_id = spark.sparkContext.applicationId
    # If the package is not a directory, it was already submitted as an archive.
    if app_id not in _configured_app_ids and _PACKAGE_DIR.is_dir():
        archive_path = f"{create_scratch_folder(spark, 'library')}/feedflow-tasks.zip"
        filesystem.write_file(spark, archive_path, _build_package_archive())
        spark.sparkContext.addPyFile(archive_path)
        _configured_app_ids.add(app_id)


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply `batch_fn` to each non-empty Arrow batch. It may return columns with any number of rows."""
    configure_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(batch_fn(batch), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def compute_per_text(
    spark: SparkSession,
    text: Column,
    batch_fn: Callable[[pa.Array], ColumnBatch],
    schema: str,
) -> Column:
    """Compute a struct per text with an Arrow UDF. Only the texts leave the JVM, with no shuffle."""
    configure_executors(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.RecordBatch.from_pydict(
            batch_fn(texts), arrow_schema
        ).to_struct_array()

    return F.arrow_udf(process_texts, return_type)(text)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
