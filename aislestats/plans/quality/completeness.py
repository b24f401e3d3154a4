"""Completeness checks: missing days, and the intraday feed compared with finalized daily shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from aislestats.functions.dates import DAY_US, HOUR_US, MINUTE_US, parse_shard_date
from aislestats.functions.events import (
    PURCHASE,
    SESSION_START,
    VIEW_ITEM,
    feed_delay_us,
    is_event,
)
from aislestats.operators.bounded import collect_distinct_values
from aislestats.sources.tables import read_events, read_table
from aislestats.storage.workspace import materialize

REQUIRED_EVENTS = [SESSION_START, VIEW_ITEM, PURCHASE]
_EVENT_KEY = ["event_date", "event_name", "event_timestamp", "user_pseudo_id"]


def shard_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which a required event type is missing.

    ``days_without_shard`` counts the days in a gap with no events at all, which points to the
    export rather than the site's tracking. The first aggregation leaves only one row per day.
    """
    required_event_name = when(is_event(*REQUIRED_EVENTS), col("event_name")).alias(
        "event_name"
    )
    shards = materialize(
        read_events(spark, data_dir)
        .select("event_date", required_event_name)
        .distinct()
        .groupBy(parse_shard_date(col("event_date")).alias("day"))
        .agg(collect_set("event_name").alias("names"))
    )
    date_range = shards.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = date_range.select(explode("days").alias("day"))
    missing_names = array_except(lit(REQUIRED_EVENTS), coalesce("names", array()))
    missing_events = calendar.join(shards, "day", "left").withColumn(
        "event_name", explode(missing_names)
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    gap_key = date_sub(
        "day", row_number().over(Window.partitionBy("event_name").orderBy("day"))
    )
    return (
        missing_events.withColumn("run", gap_key)
        .groupBy("event_name", "run")
        .agg(
            F.min("day").alias("gap_from"),
            F.max("day").alias("gap_to"),
            count("*").cast("int").alias("days"),
            count_if(isnull("names")).cast("int").alias("days_without_shard"),
        )
        .drop("run")
    )


def intraday_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily shards with the intraday feed, per day and event type.

    Only days present in both sources are compared. Duplicate events are matched one to one;
    ``missed_hits`` counts the distinct events that are entirely missing from the feed.
    """
    intraday_events = read_table(spark, data_dir, "intraday_events")
    daily_events = _filter_to_matching_days(
        read_events(spark, data_dir), intraday_events
    )
    intraday_events = _filter_to_matching_days(intraday_events, daily_events)
    return (
        daily_events.selectExpr(*_EVENT_KEY, "1 AS daily", "0 AS live")
        .union(intraday_events.selectExpr(*_EVENT_KEY, "0 AS daily", "1 AS live"))
        .groupBy(*_EVENT_KEY)
        .agg(F.sum("daily").alias("daily"), F.sum("live").alias("live"))
        .groupBy("event_date", "event_name")
        .agg(
            expr("sum(least(daily, live)) AS matched"),
            expr("sum(greatest(daily - live, 0)) AS only_daily"),
            expr("sum(greatest(live - daily, 0)) AS only_intraday"),
            expr("count_if(live = 0) AS missed_hits"),
        )
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each day's intraday events by arrival latency, to show when its metrics stabilize.

    The buckets are mutually exclusive. ``early`` events appear to arrive before their event time,
    because the device's clock is ahead.
    """
    delay_us = feed_delay_us()
    intraday_events = read_table(spark, data_dir, "intraday_events")
    return intraday_events.groupBy("event_date").agg(
        count("*").alias("events"),
        count_if(delay_us < 0).alias("early"),
        count_if(delay_us.between(0, MINUTE_US)).alias("within_a_minute"),
        count_if(delay_us.between(MINUTE_US + 1, HOUR_US)).alias("within_an_hour"),
        count_if(delay_us.between(HOUR_US + 1, DAY_US)).alias("within_a_day"),
        count_if(delay_us > DAY_US).alias("later"),
        F.max(delay_us).alias("longest_delay_us"),
    )


def _filter_to_matching_days(events: DataFrame, other: DataFrame) -> DataFrame:
    """Filter to the dates in ``other``, using a calendar-bounded list that allows shard pruning."""
    return events.filter(
        col("event_date").isin(collect_distinct_values(other, "event_date"))
    )
