"""Test partitioned datasets, merge tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedflow.session import default_settings
from feedflow.storage import filesystem
from feedflow.storage.filesystem import ManagedFolder
from feedflow.storage.merge_table import MergeTable
from feedflow.storage.partitioned import PartitionedDataset
from feedflow.storage.scratch import Workspace, materialize, create_scratch_folder
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    get_data_file_mtimes,
    frame,
    collect_sorted_rows,
)

DAILY_SCHEMA = "day date, value bigint"
TOTALS_SCHEMA = "key string, total bigint"


def create_totals_table(spark, path, fan_in=16):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return MergeTable(spark, str(path), TOTALS_SCHEMA, sum_by_key, fan_in=fan_in)


def test_missing_dataset_or_partition_reads_as_empty(spark, tmp_path):
    dataset = PartitionedDataset(spark, str(tmp_path / "days"), DAILY_SCHEMA, ("day",))
    assert collect_sorted_rows(dataset.read()) == []
    dataset.append(frame(spark, DAILY_SCHEMA, [(DAY_1, 1)]))
    assert collect_sorted_rows(dataset.read_day(DAY_2)) == []
    assert collect_sorted_rows(dataset.read_day(DAY_1)) == [(DAY_1, 1)]


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_days_clears_target_partitions_without_rows_and_preserves_others(
    spark, setting, tmp_path, session_mode
):
    setting("spark.sql.sources.partitionOverwriteMode", session_mode)
    dataset = PartitionedDataset(
        spark, str(tmp_path), DAILY_SCHEMA, ("day",), format="json"
    )
    dataset.append(frame(spark, DAILY_SCHEMA, [(DAY_1, 1), (DAY_2, 2), (DAY_3, 3)]))
    original_mtimes = get_data_file_mtimes(tmp_path / f"day={DAY_3}")
    dataset.replace_days(
        [DAY_1, DAY_2], frame(spark, DAILY_SCHEMA, [(DAY_1, 10), (DAY_3, 30)])
    )
    assert collect_sorted_rows(dataset.read()) == [(DAY_1, 10), (DAY_3, 3)]
    assert get_data_file_mtimes(tmp_path / f"day={DAY_3}") == original_mtimes


def test_append_splits_only_large_partitions_across_tasks(spark, setting, tmp_path):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    day_col = F.when(F.col("id") % 1_000 == 0, DAY_2).otherwise(DAY_1)
    skewed_df = spark.range(0, 100_000, 1, 8).select(
        day_col.alias("day"), F.xxhash64("id").alias("value")
    )
    PartitionedDataset(spark, str(tmp_path), DAILY_SCHEMA, ("day",)).append(skewed_df)
    assert len(get_data_file_mtimes(tmp_path / f"day={DAY_1}")) > 2
    assert len(get_data_file_mtimes(tmp_path / f"day={DAY_2}")) == 1


@pytest.mark.parametrize("renames_before_the_stop", [0, 1, 2])
def test_append_once_is_idempotent_after_partial_failure(
    spark, tmp_path, monkeypatch, renames_before_the_stop
):
    dataset = PartitionedDataset(spark, str(tmp_path), DAILY_SCHEMA, ("day",))
    dataset.append_once(frame(spark, DAILY_SCHEMA, [(DAY_1, 0)]), 0)
    original_rename = filesystem.rename
    allowed_renames = iter(range(renames_before_the_stop))

    def failing_rename(*args):
        if next(allowed_renames, None) is None:
            raise OSError("made-up stop")
        original_rename(*args)

    batch_df = frame(spark, DAILY_SCHEMA, [(DAY_1, 1), (DAY_2, 2)])
    monkeypatch.setattr(filesystem, "rename", failing_rename)
    with pytest.raises(OSError, match="made-up stop"):
        dataset.append_once(batch_df, 1)
    monkeypatch.undo()
    for _ in range(2):
        dataset.append_once(batch_df, 1)
    assert collect_sorted_rows(dataset.read()) == [(DAY_1, 0), (DAY_1, 1), (DAY_2, 2)]


def test_load_is_applied_exactly_once(spark, tmp_path):
    df = frame(spark, TOTALS_SCHEMA, [("a", 1)])
    assert create_totals_table(spark, tmp_path).load(df, 0)
    assert not create_totals_table(spark, tmp_path).load(df, 0)
    assert create_totals_table(spark, tmp_path).load(df, 1)
    assert collect_sorted_rows(create_totals_table(spark, tmp_path).read()) == [
        ("a", 2)
    ]
    with pytest.raises(ValueError, match="past load 0"):
        create_totals_table(spark, tmp_path).load(df, 0)


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = create_totals_table(spark, tmp_path, fan_in=2)
    table.load(frame(spark, TOTALS_SCHEMA, [("a", 1)]))
    failing_col = F.when(F.col("id") < 3, 1).otherwise(F.raise_error("made-up failure"))
    with pytest.raises(Exception, match="made-up failure"):
        table.load(
            spark.range(4).select(F.lit("a").alias("key"), failing_col.alias("total"))
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.load(frame(spark, TOTALS_SCHEMA, [("a", 5)]))
    assert collect_sorted_rows(table.read()) == [("a", 6)]


def test_loads_are_compacted_into_few_folders(spark, tmp_path):
    create_totals_table(spark, tmp_path).load(
        frame(spark, TOTALS_SCHEMA, [("earlier run", 1)])
    )
    previous_run_mtimes = get_data_file_mtimes(tmp_path)
    table = create_totals_table(spark, tmp_path, fan_in=3)
    for load_id in range(1, 13):
        table.load(frame(spark, TOTALS_SCHEMA, [("a", load_id)]), load_id)
        assert collect_sorted_rows(table.read()) == [
            ("a", load_id * (load_id + 1) // 2),
            ("earlier run", 1),
        ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert len(list(tmp_path.iterdir())) < 8
    assert previous_run_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    assert {str(file.parent) for file in previous_run_mtimes} <= set(table.superseded())


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_workspace_deletes_intermediates_and_keeps_results(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with Workspace(spark, "numbers") as workspace:
        first_df = workspace.step(spark.range(3))
        second_df = workspace.step(first_df, replacing=first_df)
        assert exists_on_disk(second_df) and not exists_on_disk(first_df)
        result_df = workspace.result(second_df)
    assert result_df.count() == 3 and not exists_on_disk(second_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_default_settings_respect_user_config_and_revert_on_exit(spark, setting):
    user_set_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.openCostInBytes"
    setting(user_set_key, "5")
    with default_settings(spark, {user_set_key: "7", unset_key: "9"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("5", "9")
    assert (spark.conf.get(user_set_key), spark.conf.get(unset_key, None)) == (
        "5",
        None,
    )
