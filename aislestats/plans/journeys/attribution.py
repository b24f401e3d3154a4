"""Marketing channel attribution for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from aislestats.functions.dates import DAY_US
from aislestats.functions.events import PURCHASE, SESSION_START, UNASSIGNED, is_event
from aislestats.functions.money import cast_decimals_to_double, safe_divide
from aislestats.operators.facts import (
    ORDER_KEYS,
    build_event_facts,
    build_orders,
    filter_not_null,
)
from aislestats.operators.lookback import with_lookback_count
from aislestats.operators.markov import compute_removal_effects
from aislestats.operators.ordering import with_previous
from aislestats.operators.skew import salted_join
from aislestats.plans.journeys.conversion import LOOKBACK_DAYS
from aislestats.sources.tables import read_events
from aislestats.storage.workspace import materialize

_VISITOR_KEY = ["user_pseudo_id"]


def channel_attribution(
    spark: SparkSession, data_dir: str, *, look_back_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribute order value to channels using first-touch, last-touch and linear models.

    An order's touchpoints are its visitor's session starts within the lookback window. Orders with
    no touchpoints are attributed to ``Unassigned``. Orders are never joined to individual
    touchpoints, only to a count and first and last timestamps for each channel the visitor used.
    """
    events = filter_not_null(read_events(spark, data_dir), "user_pseudo_id")
    touchpoints = materialize(_extract_touchpoints(events))
    orders = materialize(build_orders(events).drop("day"))
    visitor_channels = touchpoints.select(*_VISITOR_KEY, "channel").distinct()
    order_channels = materialize(salted_join(orders, visitor_channels, _VISITOR_KEY))
    touch_counts = with_lookback_count(
        order_channels, touchpoints, [*_VISITOR_KEY, "channel"], look_back_days * DAY_US
    )
    touch_counts = materialize(touch_counts.filter("moments > 0"))

    journeys = touch_counts.groupBy(*ORDER_KEYS).agg(
        F.sum("moments").alias("touches"),
        expr("min(struct(first_us, channel)).channel AS first"),
        expr("max(struct(last_us, channel)).channel AS last"),
    )
    attributions = touch_counts.join(journeys, ORDER_KEYS).selectExpr(
        "channel",
        "value",
        "channel = first AS is_first",
        "channel = last AS is_last",
        "moments / touches AS part",
    )
    unattributed_orders = orders.join(touch_counts, ORDER_KEYS, "left_anti")
    unattributed_orders = unattributed_orders.selectExpr(
        f"'{UNASSIGNED}'", "value", "true", "true", "1D"
    )
    attributions = attributions.union(unattributed_orders)
    channel_totals = attributions.groupBy("channel").agg(
        count("*").alias("orders"),
        expr("sum(if(is_first, value, 0)) AS first_touch"),
        expr("sum(if(is_last, value, 0)) AS last_touch"),
        expr("sum(double(value) * part) AS linear"),
    )
    return cast_decimals_to_double(channel_totals)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions by removal effect, the share of conversions lost without a channel.

    Each visitor's touchpoints up to their first purchase form a path through a first-order Markov
    chain (Anderl et al., 2016). Transitions are counted across all paths, and the chain is solved
    on the executors from that sparse table. If there are no conversions, ``removal_effect`` and
    ``conversions`` are null.
    """
    transitions = materialize(
        _count_transitions(
            filter_not_null(read_events(spark, data_dir), "user_pseudo_id")
        )
    )
    removal_effects = materialize(compute_removal_effects(transitions))
    total_conversions = (
        transitions.filter("target IS NULL").agg(F.sum("count")).scalar()
    )
    attribution_share = safe_divide("lost", removal_effects.agg(F.sum("lost")).scalar())
    return removal_effects.select(
        col("state").alias("channel"),
        col("visits").alias("touches"),
        safe_divide("lost", total_conversions).alias("removal_effect"),
        (total_conversions * attribution_share).alias("conversions"),
    )


def _extract_touchpoints(events: DataFrame) -> DataFrame:
    session_starts = build_event_facts(events, SESSION_START)
    return session_starts.selectExpr(
        *_VISITOR_KEY, "event_timestamp AS at_us", "channel"
    ).distinct()


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``source`` (null for path start) to ``target`` (null for conversion)."""
    touchpoints = materialize(_extract_touchpoints(events))
    purchases = events.filter(is_event(PURCHASE))
    first_purchases = purchases.groupBy(*_VISITOR_KEY).agg(
        F.min("event_timestamp").alias("bought_us")
    )
    paths = salted_join(touchpoints, first_purchases, _VISITOR_KEY, "left")
    paths = materialize(paths.filter("bought_us IS NULL OR at_us <= bought_us"))

    channel_transitions = with_previous(paths, _VISITOR_KEY, ["at_us", "channel"])
    channel_transitions = channel_transitions.selectExpr(
        "previous.channel AS source", "channel AS target"
    )
    last_touch = expr("max(struct(at_us, channel)).channel AS source")
    conversions = (
        filter_not_null(paths, "bought_us").groupBy(*_VISITOR_KEY).agg(last_touch)
    )
    transitions = channel_transitions.unionByName(conversions, allowMissingColumns=True)
    return transitions.groupBy("source", "target").count()
