"""Item reports: ABC revenue classification, top movers, and items viewed but not purchased."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from aislestats.functions.dates import shard_in_period
from aislestats.functions.events import (
    ADD_TO_CART,
    PURCHASE,
    VIEW_ITEM,
    is_event,
    when_event,
)
from aislestats.functions.money import safe_divide, total, sum_and_round_to_cents
from aislestats.operators.facts import build_named_item_facts
from aislestats.operators.figures import compute_metrics_with_prior
from aislestats.operators.ordering import RunningAggregate, with_running_aggregates
from aislestats.operators.ranking import top_per_group
from aislestats.periods import Period, shard_name
from aislestats.settings import RUN_DAY
from aislestats.sources.tables import read_events
from aislestats.storage.workspace import materialize

# An item gets the first class whose threshold exceeds the revenue share of all higher-ranked items.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def item_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items with positive revenue and classify them as A, B or C by cumulative share."""
    revenues = (
        build_named_item_facts(read_events(spark, data_dir), PURCHASE)
        .groupBy("item_name")
        .agg(sum_and_round_to_cents("revenue").alias("revenue"))
        .filter("revenue > 0")
    )
    items = materialize(revenues)
    (total_revenue,) = items.agg(total("revenue")).first()
    ranked_items = with_running_aggregates(
        items.selectExpr("*", "-revenue AS descending", "1 AS one"),
        keys=[],
        order=["descending", "item_name"],
        rank=RunningAggregate("sum", "one"),
        cumulative=RunningAggregate("sum", "revenue"),
    )
    preceding_revenue = col("cumulative") - col("revenue")
    revenue_class = (
        when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked_items.select(
        "item_name",
        col("revenue").cast("double"),
        "rank",
        safe_divide("cumulative", lit(total_revenue)).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def item_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = RUN_DAY,
    weeks: int = 4,
    listed: int = 10,
) -> DataFrame:
    """Return each category's top gainers and losers in viewing sessions versus the prior period."""
    period = Period.last_weeks(run_day, weeks)
    views = build_named_item_facts(
        read_events(spark, data_dir, period.with_prior()), VIEW_ITEM
    )
    session_changes = (
        compute_metrics_with_prior(views, ["category", "item_name"], period.first)
        .withColumn("change", expr("sessions - sessions_prior"))
        .filter("change != 0")
        .withColumn("direction", expr("if(change > 0, 'up', 'down')"))
    )
    group_keys = ["category", "direction"]
    top_movers = top_per_group(
        session_changes, group_keys, [F.abs("change").desc(), "item_name"], listed
    )
    return top_movers.select(
        *group_keys, "rank", "item_name", "sessions", "sessions_prior", "change"
    )


def viewed_not_bought(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = RUN_DAY,
    weeks: int = 13,
    min_sessions: int = 3,
) -> DataFrame:
    """Return items viewed but not sold in the last full ``weeks``, with their last sale date."""
    period = Period.last_weeks(run_day, weeks)
    is_purchase = is_event(PURCHASE)
    event_filter = shard_in_period(period) | (
        is_purchase & (col("event_date") < shard_name(period.first))
    )
    events = read_events(spark, data_dir).filter(event_filter)
    return (
        build_named_item_facts(events, VIEW_ITEM, ADD_TO_CART, PURCHASE)
        .groupBy(
            "item_name",
            "event_name",
            when(~is_purchase, col("session_key")).alias("session"),
        )
        .agg(F.max("day").alias("day"))
        .groupBy("item_name")
        .agg(
            count(when_event(VIEW_ITEM, "session")).alias("sessions"),
            count(when_event(ADD_TO_CART, "session")).alias("cart_sessions"),
            F.max(when_event(PURCHASE, "day")).alias("last_sold"),
        )
        .filter(col("sessions") >= min_sessions)
        .filter(isnull("last_sold") | (col("last_sold") < period.first))
    )
