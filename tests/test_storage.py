"""Tests for partitioned tables, JSON output and scratch directories."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest

from aislestats.operators.bounded import create_small_dataframe
from aislestats.storage import files
from aislestats.storage.partitioned_table import PartitionedTable
from aislestats.storage.progress import ProgressCheckpoint
from aislestats.storage.workspace import (
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.support import collect_rows

SCHEMA = "part string, key int, value string"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")


@pytest.fixture
def frame(spark):
    return lambda *records: create_small_dataframe(spark, records, SCHEMA)


def test_partition_values_round_trip(open_table, frame):
    assert open_table().partitions() == [] and collect_rows(open_table().read()) == []
    values = ["", "../..", "007", "20260907", "a b/c=d%20", "{x}*"]
    open_table().replace(frame(*[(value, 1, None) for value in values]))
    assert open_table().partitions() == values
    assert collect_rows(open_table().read()) == [(value, 1, None) for value in values]
    assert collect_rows(open_table().read(values)) == collect_rows(open_table().read())
    assert collect_rows(open_table().read(["007", "missing"])) == [("007", 1, None)]


def test_replace_overwrites_only_target_partitions(spark, open_table, frame):
    table = open_table()
    table.replace(frame(("a", 1, "old"), ("b", 2, "old"), ("c", 3, "old")))
    untouched_files = table.read(["c"]).inputFiles()
    table.replace(frame(("a", 4, "new")), partitions=["a", "b"])
    assert collect_rows(open_table().read()) == [("a", 4, "new"), ("c", 3, "old")]
    assert open_table().read(["c"]).inputFiles() == untouched_files
    assert collect_rows(
        spark.read.parquet(table.path), "part", "key", "value"
    ) == collect_rows(table.read())


def test_progress_checkpoint_persists_without_affecting_table_reads(
    spark, open_table, frame
):
    table = open_table()
    assert ProgressCheckpoint(spark, table.path).get("step", 0) == 0
    ProgressCheckpoint(spark, table.path).record({"step": 1, "why": "test"})
    table.replace(frame(("a", 1, "row")))
    ProgressCheckpoint(spark, table.path).record({"step": 2})
    assert [
        ProgressCheckpoint(spark, table.path).get(key) for key in ("step", "why")
    ] == [2, "test"]
    assert collect_rows(table.read()) == [("a", 1, "row")]


def test_failed_atomic_write_preserves_existing_file(spark, tmp_path):
    path = str(tmp_path / "file.json")
    files.write_text(spark, path, "old")
    with pytest.raises(ZeroDivisionError), files.atomic_file(spark, path) as output:
        output.write(b"half")
        raise ZeroDivisionError
    assert files.read_text(spark, path) == "old"
    assert files.list_names(spark, str(tmp_path)) == ["file.json"]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert materialize(outer_df).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
