"""Product discovery metrics for site search, item lists and landing categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lower,
    struct,
    when,
)

from aislestats.functions.events import (
    PURCHASE,
    SEARCH,
    VIEW_ITEM,
    VIEW_ITEM_LIST,
    first_viewed_category,
    is_event,
    when_event,
    param,
    session_number,
)
from aislestats.functions.money import safe_divide
from aislestats.functions.text import label
from aislestats.operators.facts import (
    build_event_facts,
    build_named_item_facts,
    filter_not_null,
)
from aislestats.operators.skew import salted_join
from aislestats.sources.tables import read_events
from aislestats.storage.workspace import materialize


def search_term_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions with a subsequent item view or purchase for each search term.

    Terms are trimmed and lowercased. A term with many sessions and few views suggests a gap in the
    product range or in search relevance. Searches without a session count only in ``searches``.
    """
    events = read_events(spark, data_dir)
    term = lower(label(param("search_term", "string_value"))).alias("term")
    searches = materialize(
        build_event_facts(events, SEARCH)
        .groupBy("session_key", term)
        .agg(
            count("*").alias("searches"), F.min("event_timestamp").alias("searched_us")
        )
    )
    last_event_times = (
        filter_not_null(build_event_facts(events, VIEW_ITEM, PURCHASE), "session_key")
        .groupBy("session_key")
        .agg(
            F.max(when_event(VIEW_ITEM, "event_timestamp")).alias("last_view_us"),
            F.max(when_event(PURCHASE, "event_timestamp")).alias("last_purchase_us"),
        )
    )
    return (
        salted_join(searches, last_event_times, ["session_key"], "left")
        .groupBy("term")
        .agg(
            F.sum("searches").alias("searches"),
            count("session_key").alias("sessions"),
            expr("count_if(last_view_us >= searched_us) AS viewed"),
            expr("count_if(last_purchase_us >= searched_us) AS purchased"),
        )
        .withColumn("conversion", safe_divide("purchased", "sessions"))
    )


def list_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate of list items by category and ``position``.

    Impressions are deduplicated by session, item and position. An impression counts as ``clicked``
    if the session views the item at or after the time it was first shown.
    """
    events = read_events(spark, data_dir)
    join_keys = ["session_key", "item_name"]
    impressions = (
        filter_not_null(build_named_item_facts(events, VIEW_ITEM_LIST), "session_key")
        .groupBy(*join_keys, "category", col("entry_no").alias("position"))
        .agg(F.min("event_timestamp").alias("shown_us"))
    )
    views = (
        filter_not_null(build_named_item_facts(events, VIEW_ITEM), "session_key")
        .groupBy(*join_keys)
        .agg(F.max("event_timestamp").alias("last_view_us"))
    )
    return (
        impressions.join(views, join_keys, "left")
        .groupBy("category", "position")
        .agg(
            count("*").alias("impressions"),
            expr("count_if(last_view_us >= shown_us) AS clicked"),
        )
        .withColumn("click_rate", safe_divide("clicked", "impressions"))
    )


def landing_category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session outcomes by the category, device and visitor type of the first item view.

    A visitor is ``returning`` from their second session on, and ``unknown`` if the session number
    is missing. ``bounced`` counts sessions with no later item view and no purchase.
    """
    events = build_event_facts(read_events(spark, data_dir), VIEW_ITEM, PURCHASE)
    visitor_kind = (
        when(session_number().isNull(), "unknown").when(
            session_number() > 1, "returning"
        )
    ).otherwise("new")
    landing = struct(
        "event_timestamp",
        "category",
        label("device.category").alias("device"),
        visitor_kind.alias("visitor_kind"),
    )
    has_category = col("category").isNotNull()
    sessions = (
        filter_not_null(events, "session_key")
        .withColumn("category", first_viewed_category())
        .groupBy("session_key")
        .agg(
            F.min(when(has_category, landing)).alias("landing"),
            F.max(when(has_category, col("event_timestamp"))).alias("last_view_us"),
            bool_or(is_event(PURCHASE)).alias("bought"),
        )
    )
    return (
        filter_not_null(sessions, "landing")
        .groupBy("landing.category", "landing.device", "landing.visitor_kind")
        .agg(
            count("*").alias("sessions"),
            expr(
                "count_if(last_view_us = landing.event_timestamp AND NOT bought) AS bounced"
            ),
            count_if("bought").alias("purchased"),
        )
        .withColumn("conversion", safe_divide("purchased", "sessions"))
    )
