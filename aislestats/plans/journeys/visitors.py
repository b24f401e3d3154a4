"""Visitor cohort retention, repeat purchases and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from aislestats.functions.dates import DAY_US, month_index, month_of
from aislestats.functions.events import PURCHASE, first_viewed_category, is_event
from aislestats.functions.money import (
    cast_decimals_to_double,
    safe_divide,
    sum_and_round_to_cents,
)
from aislestats.operators import visits
from aislestats.operators.facts import build_event_facts, build_orders, filter_not_null
from aislestats.operators.ordering import with_previous
from aislestats.operators.skew import salted_join
from aislestats.sources.tables import read_events
from aislestats.storage.workspace import materialize


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and buyer counts by the month and category of visitors' first item view.

    Events are pre-aggregated to one row per visitor and month, so the window that finds a visitor's
    first view processes at most twelve rows per year.
    """
    events = filter_not_null(
        build_event_facts(read_events(spark, data_dir)), "user_pseudo_id"
    )
    view = when(
        col("category").isNotNull(), struct("day", "event_timestamp", "category")
    )
    monthly_activity = (
        events.withColumn("category", first_viewed_category())
        .groupBy("user_pseudo_id", month_index("day").alias("month"))
        .agg(F.min(view).alias("view"), bool_or(is_event(PURCHASE)).alias("bought"))
        .withColumn("first", F.min("view").over(Window.partitionBy("user_pseudo_id")))
        .withColumn("months_later", col("month") - month_index("first.day"))
        .filter("months_later >= 0")
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy("cohort", "category"))
    return (
        monthly_activity.groupBy(
            month_of("first.day").alias("cohort"), "first.category", "months_later"
        )
        .agg(count("*").alias("active"), count_if("bought").alias("buyers"))
        .withColumn("retention", safe_divide("active", cohort_size))
    )


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly repeat orders, repeat revenue and mean days since the previous order.

    Duplicate events for the same order are counted once.
    """
    orders = build_orders(read_events(spark, data_dir))
    gap_days = (col("at_us") - col("previous.at_us")) / DAY_US
    return cast_decimals_to_double(
        with_previous(orders, ["user_pseudo_id"], ["at_us", "transaction_id"])
        .groupBy(month_of("day").alias("month"))
        .agg(
            count("*").alias("orders"),
            count("previous").alias("repeat_orders"),
            sum_and_round_to_cents("value").alias("revenue"),
            sum_and_round_to_cents(when(isnotnull("previous"), col("value"))).alias(
                "repeat_revenue"
            ),
            avg(gap_days).alias("mean_gap_days"),
        )
    )


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity timeout and compare with the export's sessions.

    ``session_ids`` counts the distinct exported session IDs in a visit. ``without_id`` counts
    events with no session ID, which session-based reports exclude.
    """
    events = build_event_facts(read_events(spark, data_dir))
    visit_keys = ["user_pseudo_id", "visit_no"]
    session_spans = materialize(
        visits.aggregate_spans(
            visits.build_event_spans(events),
            [*visits.SLOT_KEYS, "session_id"],
            count("*").alias("events"),
            count_if(isnull("session_id")).alias("without_id"),
            bool_or(is_event(PURCHASE)).alias("purchased"),
        )
    )
    slots = visits.with_visit_no(
        visits.aggregate_spans(session_spans, visits.SLOT_KEYS)
    )
    numbered_spans = salted_join(
        session_spans, slots.select(*visits.SLOT_KEYS, "visit_no"), visits.SLOT_KEYS
    )
    return visits.aggregate_spans(
        numbered_spans,
        visit_keys,
        F.sum("events").alias("events"),
        count_distinct("session_id").alias("session_ids"),
        F.sum("without_id").alias("without_id"),
        bool_or("purchased").alias("purchased"),
    )
