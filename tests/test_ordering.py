"""Compare block-wise running aggregates and lookbacks with Spark windows and brute-force loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, spark_partition_id

from aislestats.operators.bounded import create_small_dataframe
from aislestats.operators.lookback import with_lookback_count
from aislestats.operators.ordering import (
    RunningAggregate,
    with_position,
    with_previous,
    with_running_aggregates,
)
from tests.support import sort_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def series(spark):
    """Return three small groups and a hot key that spans most blocks, with long runs of nulls."""
    rng = random.Random(3)
    keys = ["a", "b", *["hot"] * 12, "z"]
    records = [
        (rng.choice(keys), at, rng.randrange(-9, 9) if rng.random() < 0.03 else None)
        for at in range(600)
    ]
    return create_small_dataframe(spark, records, "key string, at int, value bigint")


def test_running_aggregates_match_window_functions(series):
    actual_df = with_running_aggregates(
        series,
        ["key"],
        ["at"],
        so_far=RunningAggregate("sum", "value"),
        best_before=RunningAggregate("max", "value", exclusive=True),
        lowest_ahead=RunningAggregate("min", "value", reverse=True),
    )
    window = Window.partitionBy("key").orderBy("at")
    expected_df = series.select(
        "*",
        F.sum("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(window.rowsBetween(0, Window.unboundedFollowing)),
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)


def test_with_previous_matches_lag_across_block_boundaries(series):
    actual_df = with_previous(series, ["key"], ["at"]).select("at", "previous.at")
    expected_df = series.select(
        "at", lag("at").over(Window.partitionBy("key").orderBy("at"))
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)


def test_global_row_numbering_uses_multiple_partitions(series):
    positions_df = with_position(series, [], ["at"])
    rows = positions_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.at, row.position) for row in rows) == [
        (at, at + 1) for at in range(600)
    ]
    assert len({row.task for row in rows}) > 2


def test_lookback_count_matches_brute_force(spark):
    rng = random.Random(4)
    events = {(rng.choice("aaab"), rng.randrange(400)) for _ in range(120)}
    probes = [
        (rng.choice("aaabc"), rng.randrange(400), probe_id) for probe_id in range(200)
    ]
    expected = []
    for key, at_us, probe_id in probes:
        matches = [
            ts
            for event_key, ts in events
            if event_key == key and at_us - 7 <= ts <= at_us
        ]
        expected.append(
            (
                key,
                at_us,
                probe_id,
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
            )
        )

    actual_df = with_lookback_count(
        create_small_dataframe(spark, probes, "key string, at_us bigint, number int"),
        create_small_dataframe(spark, list(events), "key string, at_us bigint"),
        ["key"],
        span_us=7,
    )
    assert collect_rows(actual_df) == sort_rows(expected)
