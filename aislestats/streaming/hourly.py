"""Hourly streaming aggregations of intraday events: focus group metrics and trending items."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    when,
)

from aislestats.functions.dates import HOUR_US, floor_timestamp, utc_day, utc_day_name
from aislestats.functions.events import VIEW_ITEM, feed_delay_us, is_event
from aislestats.functions.money import total, sum_and_round_to_cents
from aislestats.operators.bounded import collect_distinct_values
from aislestats.operators.facts import (
    filter_to_focus_groups,
    item_facts,
    build_named_item_facts,
    filter_not_null,
)
from aislestats.operators.ranking import top_per_group
from aislestats.sources.tables import read_focus_rules
from aislestats.storage import files
from aislestats.storage.workspace import materialize
from aislestats.streaming.runner import CATCH_UP, Pace, StreamJob

LATE_AFTER_US = 2 * HOUR_US
TRENDING_HOURS = 6
TRENDING_ITEMS = 10

_HOURLY_FOCUS_SCHEMA = (
    "hour_us bigint, focus_key string, views bigint, units bigint, revenue double, "
    "late_entries bigint, utc_day string"
)
_VIEWERS_SCHEMA = "hour_us bigint, item_name string, session_key string, utc_day string"
_RANKINGS_SCHEMA = (
    "window_us bigint, rank int, item_name string, sessions bigint, utc_day string"
)
_WINDOW_OFFSETS_US = [hours * HOUR_US for hours in range(TRENDING_HOURS)]


def stream_focus_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly views, units and revenue per focus group, excluding late rows.

    A row is late if it was received more than two hours after its event time. Unlike a watermark,
    this depends only on the row, so results are independent of batch boundaries. Late rows are
    written to the ``late_rows`` table and only contribute to ``late_entries``. The streaming state
    holds one row per hour and focus group.
    """
    job = StreamJob(spark, "focus_hourly_stream", output_dir, pace)
    hourly_table = job.keyed_table(
        "hours", _HOURLY_FOCUS_SCHEMA, "utc_day", ["hour_us", "focus_key"]
    )
    events = job.source(data_dir, "intraday_events")
    is_late = feed_delay_us() > LATE_AFTER_US
    hourly_metrics = (
        filter_to_focus_groups(item_facts(events), read_focus_rules(spark, data_dir))
        .groupBy(
            floor_timestamp("event_timestamp", HOUR_US).alias("hour_us"), "focus_key"
        )
        .agg(
            count_if(~is_late & is_event(VIEW_ITEM)).alias("views"),
            total(when(~is_late, col("units"))).alias("units"),
            sum_and_round_to_cents(when(~is_late, col("revenue"))).alias("revenue"),
            count_if(is_late).alias("late_entries"),
        )
        .withColumn("utc_day", utc_day(col("hour_us")))
    )
    late_rows_writer = (
        events.filter(is_late)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", files.join(job.folder, "late_rows"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits state for evaluated batches, so materialize even if already upserted.
        hourly_table.upsert(materialize(batch_df), batch_id)

    job.run(hourly_metrics, process_batch, late_rows=late_rows_writer)
    return hourly_table.read().drop("utc_day")


def stream_trending_items(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = CATCH_UP,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the top ten items by distinct viewing sessions per six-hour window, sliding hourly.

    Viewing sessions are stored per hour rather than per window. Each micro-batch re-ranks only the
    windows it affects, using the stored hours that those windows span.
    """
    job = StreamJob(spark, "trending_items_stream", output_dir, pace)
    viewers = job.log("viewers", _VIEWERS_SCHEMA, "utc_day")
    rankings = job.keyed_table(
        "rankings", _RANKINGS_SCHEMA, "utc_day", ["window_us", "rank"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_days = viewers.add(batch_df.distinct(), batch_id)
        batch_hours = collect_distinct_values(
            viewers.read(batch_days).filter(col("batch") == batch_id), "hour_us"
        )
        affected_windows = {
            hour - offset for hour in batch_hours for offset in _WINDOW_OFFSETS_US
        }
        window_hours = {
            window + offset
            for window in affected_windows
            for offset in _WINDOW_OFFSETS_US
        }
        window_viewers = viewers.read(map(utc_day_name, window_hours)).filter(
            _isin_numbers("hour_us", window_hours)
        )
        top_items = _rank_items_per_window(window_viewers, affected_windows).withColumn(
            "utc_day", utc_day(col("window_us"))
        )
        rankings.upsert(top_items, batch_id)

    views = build_named_item_facts(job.source(data_dir, "intraday_events"), VIEW_ITEM)
    hourly_views = filter_not_null(views, "session_key").select(
        floor_timestamp("event_timestamp", HOUR_US).alias("hour_us"),
        "item_name",
        "session_key",
        utc_day(col("event_timestamp")).alias("utc_day"),
    )
    job.run(hourly_views, process_batch)
    return rankings.read().drop("utc_day")


def _rank_items_per_window(
    viewers: DataFrame, window_starts: Iterable[int]
) -> DataFrame:
    """Return the top items by distinct session count for each window in ``window_starts``."""
    candidate_starts = array(
        *[col("hour_us") - offset for offset in _WINDOW_OFFSETS_US]
    )
    counts = (
        viewers.withColumn("window_us", explode(candidate_starts))
        .filter(_isin_numbers("window_us", window_starts))
        .groupBy("window_us", "item_name")
        .agg(count_distinct("session_key").alias("sessions"))
    )
    return top_per_group(
        counts, ["window_us"], [desc("sessions"), "item_name"], TRENDING_ITEMS
    )


def _isin_numbers(column: str, numbers: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate, avoiding the per-value JVM calls that ``isin`` makes."""
    in_list = ", ".join(map(str, sorted(numbers)))
    return expr(f"{column} IN ({in_list})") if in_list else lit(False)
