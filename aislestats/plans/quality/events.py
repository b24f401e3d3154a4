"""Event-level data quality checks and detection of abnormally high-volume visitors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from aislestats.functions.events import (
    PURCHASE,
    SESSION_PARAM,
    VIEW_ITEM,
    is_event,
    session_id,
)
from aislestats.functions.money import safe_divide
from aislestats.functions.text import is_valid_id, trim_to_null
from aislestats.operators.facts import build_event_facts, filter_not_null
from aislestats.sources.tables import validate_schema, read_events
from aislestats.storage.workspace import materialize


def event_quality_audit(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count, per daily shard, the issues that make reports drop, merge or double-count events.

    Raises if the table does not match the declared schema or, with ``strict``, if an event has
    multiple session ids. Duplicate rows are detected by a SHA-256 digest of all columns, so that
    32 bytes per event are shuffled instead of the full row.
    """
    validate_schema(spark, data_dir, "web_events")
    events = read_events(spark, data_dir)
    has_multiple_session_ids = (
        _count_where("event_params.key", lambda key: key == SESSION_PARAM) >= 2
    )
    if strict and (
        invalid_row := events.filter(has_multiple_session_ids)
        .select("event_date")
        .first()
    ):
        raise ValueError(
            f"{SESSION_PARAM} is sent twice in an event of {invalid_row.event_date}"
        )

    is_view_or_purchase = is_event(VIEW_ITEM, PURCHASE)

    def count_blank_entries(field: str) -> Column:
        blank_count = _count_where(
            f"items.{field}", lambda value: trim_to_null(value).isNull()
        )
        return when(is_view_or_purchase, blank_count).otherwise(0)

    checks = {
        "no_visitor": isnull("user_pseudo_id"),
        "no_session_id": session_id().isNull(),
        "double_session_id": has_multiple_session_ids,
        "no_items": is_view_or_purchase & (coalesce(array_size("items"), lit(0)) == 0),
        "unlabelled_entries": count_blank_entries("item_category"),
        "nameless_entries": count_blank_entries("item_name"),
        "no_transaction": is_event(PURCHASE) & ~is_valid_id("ecommerce.transaction_id"),
    }
    digest = unhex(sha2(to_json(struct("*")), 256)).alias("digest")
    issue_counts = [check.cast("int").alias(name) for name, check in checks.items()]
    issue_totals = [F.sum(name).alias(name) for name in checks]
    return (
        events.select("event_date", digest, *issue_counts)
        .groupBy("event_date", "digest")
        .agg(count("*").alias("copies"), *issue_totals)
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("events"),
            expr("sum(copies - 1) AS repeats"),
            *issue_totals,
        )
    )


def event_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event type's parameters by frequency, value type and cardinality."""
    events = read_events(spark, data_dir)
    # Zero-based occurrence index of the key within its event: 0 is the first, 1 the second.
    occurrence_expr = "if(all_differ, 0, size(filter(slice(keys, 1, pos), other -> other <=> param.key)))"
    params = (
        events.withColumn("keys", col("event_params.key"))
        .withColumn("all_differ", size(array_distinct("keys")) == size("keys"))
        .selectExpr(
            "event_name",
            "keys",
            "all_differ",
            "posexplode(event_params) AS (pos, param)",
        )
        .selectExpr(
            "event_name",
            "param.key AS param_key",
            "param.value.*",
            f"{occurrence_expr} earlier",
        )
    )
    # Most values repeat, so pre-aggregating leaves few rows for the two distinct counts to expand.
    value_counts = params.groupBy(
        "event_name", "param_key", "int_value", "string_value"
    ).agg(
        count("*").alias("entries"),
        expr("count_if(earlier = 0) AS events"),
        expr("count_if(earlier = 1) AS doubled"),
        count("double_value").alias("as_double"),
    )
    profile = value_counts.groupBy("event_name", "param_key").agg(
        F.sum("events").alias("events"),
        F.sum("doubled").alias("doubled"),
        expr("sum(if(int_value IS NULL, 0, entries)) AS as_int"),
        expr("sum(if(string_value IS NULL, 0, entries)) AS as_string"),
        F.sum("as_double").alias("as_double"),
        count_distinct("int_value").alias("distinct_ints"),
        count_distinct("string_value").alias("distinct_strings"),
    )
    profile_with_totals = profile.join(
        events.groupBy("event_name").count(), "event_name"
    )
    return profile_with_totals.withColumn(
        "coverage", safe_divide("events", "count")
    ).drop("count")


def heavy_visitors(
    spark: SparkSession, data_dir: str, *, listed: int = 100
) -> DataFrame:
    """Summarize the activity of the top visitors by event count, such as terminals and crawlers.

    A single-column scan finds them first, so the distinct counts run only on their events.
    """
    events = read_events(spark, data_dir)
    sort_order = [desc("events"), "user_pseudo_id"]
    top_visitors = materialize(
        filter_not_null(events, "user_pseudo_id")
        .groupBy("user_pseudo_id")
        .agg(count("*").alias("events"))
        .orderBy(*sort_order)
        .limit(listed)
        .withColumn("rank", row_number().over(Window.orderBy(*sort_order)))
    )
    top_visitor_events = build_event_facts(
        events.join(broadcast(top_visitors), "user_pseudo_id", "left_semi")
    )
    active_day_stats = (
        top_visitor_events.groupBy("user_pseudo_id", "event_date")
        .count()
        .groupBy("user_pseudo_id")
        .agg(count("*").alias("active_days"), F.max("count").alias("peak_day_events"))
    )
    activity = top_visitor_events.groupBy("user_pseudo_id").agg(
        count_distinct("session_id").alias("sessions"),
        count_if(is_event(VIEW_ITEM)).alias("item_views"),
        count_distinct("transaction_id").alias("transactions"),
    )
    visitor_summary = active_day_stats.join(activity, "user_pseudo_id").join(
        broadcast(top_visitors), "user_pseudo_id"
    )
    return visitor_summary.select(
        "user_pseudo_id",
        "rank",
        "events",
        safe_divide("events", events.agg(count("*")).scalar()).alias("share"),
        "sessions",
        "active_days",
        "peak_day_events",
        "item_views",
        "transactions",
    )


def _count_where(array_column: str, predicate: Callable[[Column], Column]) -> Column:
    return coalesce(array_size(F.filter(array_column, predicate)), lit(0))
