"""Sessionize each visitor's events into visits using an idle timeout.

Events in the same fixed time slot, sized to the timeout, always belong to the same visit, so they
are pre-aggregated. The subsequent window then sees at most one row per visitor and slot (48 per
day), no matter how many events a terminal or crawler sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from aislestats.functions.dates import MINUTE_US, floor_timestamp
from aislestats.operators.facts import filter_not_null

IDLE_TIMEOUT_US = 30 * MINUTE_US
SLOT_KEYS = ["user_pseudo_id", "slot_us"]


def build_event_spans(events: DataFrame) -> DataFrame:
    """Convert each event that has a visitor ID into a zero-length span in its time slot."""
    event_ts = col("event_timestamp")
    return filter_not_null(events, "user_pseudo_id").withColumns(
        {
            "slot_us": floor_timestamp("event_timestamp", IDLE_TIMEOUT_US),
            "started_us": event_ts,
            "ended_us": event_ts,
        }
    )


def aggregate_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge spans per ``keys``, from earliest start to latest end, adding the ``aggregates``."""
    return spans.groupBy(*keys).agg(
        F.min("started_us").alias("started_us"),
        F.max("ended_us").alias("ended_us"),
        *aggregates,
    )


def with_visit_no(spans: DataFrame) -> DataFrame:
    """Add ``visit_no``, the 1-based visit number per visitor. Spans may overlap or be nested."""
    window = Window.partitionBy("user_pseudo_id").orderBy("started_us", "ended_us")
    max_prior_end = F.max("ended_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = coalesce(
        col("started_us") - max_prior_end > IDLE_TIMEOUT_US, lit(True)
    )
    visit_no = count_if("opens").over(window)
    return (
        spans.withColumn("opens", is_new_visit)
        .withColumn("visit_no", visit_no)
        .drop("opens")
    )
