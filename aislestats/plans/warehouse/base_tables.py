"""Flattened item and session tables, so that consumers don't have to unnest events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    posexplode_outer,
    struct,
    when,
)

from aislestats.functions.dates import month_of
from aislestats.functions.events import PURCHASE, VIEW_ITEM, is_event, when_event
from aislestats.functions.money import sum_and_round_to_cents
from aislestats.functions.text import trim_to_null
from aislestats.operators.facts import (
    SESSION_KEYS,
    build_event_facts,
    item_facts,
    filter_not_null,
    with_focus_key,
)
from aislestats.sources.tables import read_events, read_focus_rules
from aislestats.storage.workspace import resolve_output_folder, overwrite_table


def item_facts_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the ``item_facts`` table: one labelled row per item entry of every view and purchase.

    The table is partitioned by month. Rows are rebalanced by month before the write to avoid small
    files.
    """
    facts = with_focus_key(
        item_facts(read_events(spark, data_dir)), read_focus_rules(spark, data_dir)
    )
    raw_revenue = when(is_event(PURCHASE), coalesce("item_revenue", lit(0.0)))
    rebalanced_facts = facts.select(
        "day",
        "event_name",
        "event_timestamp",
        "entry_no",
        "session_key",
        "item_name",
        "category",
        "subcategory",
        "range_name",
        "focus_key",
        "transaction_id",
        "units",
        raw_revenue.alias("revenue"),
        month_of("day").alias("month"),
    ).hint("rebalance", "month")
    return overwrite_table(
        rebalanced_facts,
        resolve_output_folder(spark, output_dir),
        "item_facts",
        "month",
    ).drop("month")


def session_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``sessions``: one row per session with its span, first channel, activity and revenue.

    Items and transactions are deduplicated by including them in the first aggregation's keys, so a
    very large session is distributed across tasks and never collected into a list.
    """
    events = filter_not_null(
        build_event_facts(read_events(spark, data_dir)), *SESSION_KEYS
    )
    viewed_items = posexplode_outer(when_event(VIEW_ITEM, "items.item_name")).alias(
        "position", "name"
    )
    partial_aggregates = (
        events.select("*", viewed_items)
        .groupBy(
            *SESSION_KEYS, trim_to_null("name").alias("item_name"), "transaction_id"
        )
        .agg(
            F.min("day").alias("day"),
            F.min(struct("event_timestamp", "channel")).alias("start"),
            F.max("event_timestamp").alias("ended_us"),
            expr("count_if(coalesce(position, 0) = 0) AS events"),
            F.sum("revenue").alias("revenue"),
        )
    )
    sessions = partial_aggregates.groupBy(*SESSION_KEYS).agg(
        F.min("day").alias("day"),
        F.min("start")["event_timestamp"].alias("started_us"),
        F.max("ended_us").alias("ended_us"),
        F.min("start")["channel"].alias("channel"),
        F.sum("events").alias("events"),
        count("item_name").alias("items_viewed"),
        count("transaction_id").alias("transactions"),
        sum_and_round_to_cents("revenue").cast("double").alias("revenue"),
    )
    rebalanced_sessions = sessions.withColumn("month", month_of("day")).hint(
        "rebalance", "month"
    )
    return overwrite_table(
        rebalanced_sessions,
        resolve_output_folder(spark, output_dir),
        "sessions",
        "month",
    ).drop("month")
