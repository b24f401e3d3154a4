"""Helpers for comparing results, and for querying input tables without Spark."""

from __future__ import annotations

import itertools
import math
import shutil
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Literal
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame

from aislestats.plain_sql import build_standalone_query
from aislestats.sources.schema import TABLE_SCHEMAS
from aislestats.storage.partitioned_table import PartitionedTable

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{source}')")
    return connection


def run_sql(data_dir: str | Path, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB and return its rows. It may reference the shared views."""
    with connect(data_dir) as connection:
        return connection.execute(build_standalone_query(statement)).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, using float values only as tiebreakers."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (value is not None, None if isinstance(value, float) else value)
            for value in row
        ]
        return [*exact_keys, *(value for value in row if isinstance(value, float))]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as a standalone SQL query."""
    with connect(data_dir) as connection:
        relation = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df.collect(), relation.fetchall())


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-12)
    return one == other


@contextmanager
def stop_at_write(
    number: int, moment: Literal["before", "during", "after"]
) -> Iterator[None]:
    """Inject a failure at a job's ``number``-th write to a partitioned table.

    ``during`` is the worst case: the old partitions are deleted and the new ones not yet committed.
    """
    original_write = PartitionedTable.write
    call_counter = itertools.count(1)

    def failing_write(table: PartitionedTable, *args) -> None:
        call_number = next(call_counter)
        if call_number < number:
            original_write(table, *args)
            return
        if call_number == number and moment != "before":
            existing_files = set(Path(table.path).rglob("part-*"))
            original_write(table, *args)
            if moment == "during":
                new_files = set(Path(table.path).rglob("part-*")) - existing_files
                for partition_dir in {path.parent for path in new_files}:
                    shutil.rmtree(partition_dir)
        raise RuntimeError("stopped by the test")

    with (
        mock.patch.object(PartitionedTable, "write", failing_write),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
