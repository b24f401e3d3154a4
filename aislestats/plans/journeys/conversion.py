"""View-to-purchase conversion funnels and time to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from aislestats.functions.dates import DAY_US, month_of
from aislestats.functions.events import (
    ADD_TO_CART,
    BEGIN_CHECKOUT,
    PURCHASE,
    VIEW_ITEM,
    is_event,
    when_event,
)
from aislestats.functions.text import is_valid_id
from aislestats.operators.facts import (
    item_facts,
    build_named_item_facts,
    filter_not_null,
)
from aislestats.operators.lookback import with_lookback_count
from aislestats.operators.sieve import Sieve
from aislestats.operators.skew import salted_join
from aislestats.sources.tables import read_events
from aislestats.storage.workspace import materialize

LOOKBACK_DAYS = 30


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions in the ordered view, cart, checkout, purchase funnel per month and category.

    A session reaches checkout if its last checkout follows the first add-to-cart after its first
    view. It reaches purchase if the last checkout before its last purchase follows that add-to-cart.
    Joining each session's time bounds to its intermediate steps once therefore determines every
    stage without sorting the session's events.
    """
    events = read_events(spark, data_dir)
    funnel_keys = ["session_key", "category"]
    session_bounds = materialize(
        filter_not_null(item_facts(events, VIEW_ITEM, PURCHASE), "session_key")
        .groupBy(*funnel_keys)
        .agg(
            F.min(when_event(VIEW_ITEM, "day")).alias("day"),
            F.min(when_event(VIEW_ITEM, "event_timestamp")).alias("first_view_us"),
            F.max(when_event(PURCHASE, "event_timestamp")).alias("last_purchase_us"),
        )
        .filter("day IS NOT NULL")
        .withColumn("month", month_of("day"))
    )
    steps = filter_not_null(
        item_facts(events, ADD_TO_CART, BEGIN_CHECKOUT), "session_key"
    )
    steps = steps.withColumn("is_cart", is_event(ADD_TO_CART))
    steps = materialize(
        steps.select(*funnel_keys, "is_cart", "event_timestamp").distinct()
    )
    event_time = col("event_timestamp")
    is_cart = col("is_cart")
    cart_after_view = is_cart & (event_time >= col("first_view_us"))
    checkout_before_purchase = ~is_cart & (event_time <= col("last_purchase_us"))
    step_times = (
        salted_join(steps, session_bounds, funnel_keys)
        .groupBy(*funnel_keys, "month")
        .agg(
            F.min(when(cart_after_view, event_time)).alias("cart_us"),
            F.max(when(~is_cart, event_time)).alias("checkout_us"),
            F.max(when(checkout_before_purchase, event_time)).alias("paid_us"),
        )
    )
    return (
        session_bounds.unionByName(step_times, allowMissingColumns=True)
        .groupBy("month", "category")
        .agg(
            count("first_view_us").alias("viewed"),
            count("cart_us").alias("carted"),
            expr("count_if(checkout_us >= cart_us) AS checked_out"),
            expr("count_if(paid_us >= cart_us) AS purchased"),
        )
    )


def view_to_purchase_lag(
    spark: SparkSession, data_dir: str, *, look_back_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the buyer's prior view count and view-to-purchase lag for each purchased item."""
    events = filter_not_null(read_events(spark, data_dir), "user_pseudo_id")
    join_keys = ["user_pseudo_id", "item_name"]
    purchases = materialize(
        build_named_item_facts(events, PURCHASE)
        .filter(is_valid_id("transaction_id"))
        .groupBy(*join_keys, "transaction_id")
        .agg(F.min("event_timestamp").alias("at_us"))
    )
    views = build_named_item_facts(events, VIEW_ITEM).selectExpr(
        *join_keys, "event_timestamp AS at_us"
    )
    views = materialize(Sieve(purchases, join_keys).passing(views).distinct())
    return with_lookback_count(
        purchases, views, join_keys, look_back_days * DAY_US
    ).selectExpr(
        "user_pseudo_id",
        "transaction_id",
        "item_name",
        "at_us AS purchased_us",
        "moments AS views",
        "at_us - first_us AS since_first_us",
        "at_us - last_us AS since_last_us",
    )
