"""Tests for partitioned tables, layered tables and the shared scratch folder."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from tabletrace.scratch import CHECKPOINT_SETTING, scratch_folder, shared_folder
from tabletrace.sources import layered
from tabletrace.sources.partitioned import PartitionedTable
from tests.support import assert_rows

SCHEMA = "value INT, part STRING"


def add(table: PartitionedTable, *rows: tuple) -> None:
    table.merge(
        table.spark.createDataFrame(list(rows), SCHEMA), lambda df: df.distinct()
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    assert_rows(table.read(), [])
    add(table, (1, "a"), (2, "b"))
    files_before = set(tmp_path.glob("table/part=a/*"))
    add(table, (2, "b"), (3, "b"))
    assert_rows(table.read(), [(1, "a"), (2, "b"), (3, "b")])
    assert set(tmp_path.glob("table/part=a/*")) == files_before


def test_merge_failure_during_partition_overwrite_loses_no_data(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    add(table, (1, "a"))

    def drop_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "table/part=a")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "overwrite_partitions", drop_partition_and_fail)
        add(table, (2, "a"))
    add(table, (3, "b"))
    assert_rows(table.read(), [(1, "a"), (2, "a"), (3, "b")])


def create_sum_table(spark, table_dir) -> layered.LayeredTable:
    def sum_by_part(df):
        return df.groupBy("part").sum("value").toDF("part", "value")

    return layered.LayeredTable(
        spark, str(table_dir), "part STRING, value BIGINT", sum_by_part
    )


def create_ones_df(spark, start: int, stop: int):
    return spark.range(start, stop).selectExpr("string(id) AS part", "1L AS value")


def test_layers_are_compacted_and_batch_replay_is_idempotent(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    assert_rows(table.read(), [])
    for batch_id in [*range(9), 8, 3]:
        table.add(create_ones_df(spark, batch_id, batch_id + 2), batch_id)
    assert_rows(table.read(), [(str(n), 1 if n in (0, 9) else 2) for n in range(10)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_add_can_be_retried_after_partial_manifest_write(spark, tmp_path, monkeypatch):
    table = create_sum_table(spark, tmp_path)
    table.add(create_ones_df(spark, 0, 1), 0)

    def fail_mid_write(_spark, path, content):
        Path(path).write_bytes(content[:20])
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(layered, "write_bytes", fail_mid_write)
        table.add(create_ones_df(spark, 0, 1), 1)
    assert_rows(table.read(), [("0", 1)])
    table.add(create_ones_df(spark, 0, 1), 1)
    assert_rows(table.read(), [("0", 2)])


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in scratch_folder(spark, "x")
    assert scratch_folder(spark, "x") != scratch_folder(spark, "x")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
