"""Count the events in a lookback window before each row, without a range join.

A range join pairs every purchase of a high-volume visitor with every one of their views. Instead,
both inputs are unioned into one timeline, where each window is just a start and an end marker. The
difference in the running count between the markers is the number of events in the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aislestats.operators.ordering import RunningAggregate, with_running_aggregates
from aislestats.operators.skew import salted_join

# Sort order for markers with the same timestamp, which makes both window bounds inclusive.
_OPENS, _MOMENT, _CLOSES = range(3)


def with_lookback_count(
    anchors: DataFrame, events: DataFrame, keys: Sequence[str], span_us: int
) -> DataFrame:
    """Add ``moments``, the count of same-key ``events`` in the ``span_us`` up to each anchor row.

    Both inputs need non-null ``keys`` and a timestamp ``at_us``. Anchors must be distinct, and
    duplicate events count once. ``first_us`` and ``last_us`` are the earliest and latest event times
    in the window, or null if it is empty. Both inputs are read twice, so they should be cheap to
    compute.
    """
    anchor_keys = anchors.select(*keys).distinct()
    events = salted_join(events, anchor_keys, keys, "left_semi").distinct()
    bounds_expr = (
        f"stack(2, at_us - {span_us}, {_OPENS}, at_us, {_CLOSES}) AS (mark_us, mark)"
    )
    window_markers = anchors.selectExpr("*", bounds_expr, "xxhash64(*) AS tie_break")
    event_markers = events.selectExpr(
        *keys,
        "at_us AS mark_us",
        f"{_MOMENT} AS mark",
        "at_us AS moment_us",
        "1 AS one",
    )
    timeline = with_running_aggregates(
        window_markers.unionByName(event_markers, allowMissingColumns=True),
        keys,
        ["mark_us", "mark", "tie_break"],
        passed=RunningAggregate("sum", "one"),
        latest_us=RunningAggregate("max", "moment_us"),
        next_us=RunningAggregate("min", "moment_us", reverse=True),
    )
    return (
        timeline.filter(f"mark != {_MOMENT}")
        .groupBy(*anchors.columns)
        .agg(
            expr(f"coalesce(sum(if(mark = {_CLOSES}, passed, -passed)), 0) AS moments"),
            expr(f"max(next_us) FILTER (WHERE mark = {_OPENS}) AS first_us"),
            expr(f"max(latest_us) FILTER (WHERE mark = {_CLOSES}) AS last_us"),
        )
        .withColumn("first_us", expr("if(moments > 0, first_us, NULL)"))
        .withColumn("last_us", expr("if(moments > 0, last_us, NULL)"))
    )
