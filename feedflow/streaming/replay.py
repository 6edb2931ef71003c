"""Replays stored tables as streams that arrive in chunks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.operators.slices import compute_range_bounds
from feedflow.sources.tables import Tables, read_parquet_stream
from feedflow.storage import filesystem
from feedflow.storage.scratch import create_scratch_folder


def arrivals(
    tables: Tables,
    table_names: Sequence[str],
    num_chunks: int | None,
    optional: bool = False,
) -> Iterator[list[DataFrame]]:
    """Yield a list of streams, one per table, for each catch-up run of a job.

    If `num_chunks` is None, yield once and stream the tables in place, so a job can resume whenever
    new files are added. Otherwise, copy the tables and release one chunk per run in `seq` order,
    simulating the stops and restarts of a scheduled job.
    """
    if num_chunks is None:
        yield [tables.stream(name, optional) for name in table_names]
        return
    spark = tables.spark
    folder = create_scratch_folder(spark, "replay")
    streams = []
    for name in table_names:
        table = tables.read(name, optional)
        bound_flags = (
            (F.col("seq") >= bound).cast("int")
            for bound in compute_range_bounds(table, "seq", num_chunks)
        )
        chunked_df = table.withColumn("instalment", sum(bound_flags, F.lit(0)))
        chunked_df.write.partitionBy("instalment").parquet(f"{folder}/{name}")
        streams.append(
            read_parquet_stream(spark, f"{folder}/{name}/arrived-*", table.schema)
        )
    for chunk_index in range(num_chunks):
        for staged_path in filesystem.glob_paths(
            spark, folder, f"*/instalment={chunk_index}"
        ):
            name = staged_path.partition("/")[0]
            filesystem.rename(
                spark,
                f"{folder}/{staged_path}",
                f"{folder}/{name}/arrived-{chunk_index}",
            )
        yield streams
