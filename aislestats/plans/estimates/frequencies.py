"""Approximate frequent items and quantiles from bounded-size sketches, each in a single shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from aislestats.functions.dates import month_of
from aislestats.functions.events import PURCHASE, VIEW_ITEM
from aislestats.operators.facts import (
    build_event_facts,
    build_named_item_facts,
    filter_not_null,
    with_focus_key,
)
from aislestats.plans.reports.items import ATTRIBUTES
from aislestats.plans.reports.layout import SHORT_NAMES
from aislestats.sources.tables import read_events, read_focus_rules

# A frequent-items sketch with M counters has an error of at most 3.5 / M of the row count, and
# tracks 0.75 * M values. These settings give 512 counters (0.7%) and 2,048 counters (0.2%).
ATTRIBUTE_VALUES_TRACKED = 384
CATEGORY_ITEMS_TRACKED = 1_536

# Midpoint between the required inclusion (2%) and exclusion (1%) thresholds.
MIN_FREQUENT_SHARE = 0.015

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's most frequent id, category, sub-category, brand and focus.

    Null counts as a value. The chosen value trails the true mode by at most 2% of the item's rows.
    """
    item_facts = build_named_item_facts(read_events(spark, data_dir))
    facts_with_focus = with_focus_key(item_facts, read_focus_rules(spark, data_dir))
    mode_exprs = [
        _approx_mode(column).alias(SHORT_NAMES[column]) for column in ATTRIBUTES
    ]
    return facts_with_focus.groupBy("item_name").agg(
        count("*").alias("entries"), *mode_exprs
    )


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items with at least 2% of their category's views, and none with under 1%."""
    max_items = int(1 / MIN_FREQUENT_SHARE)
    top_items = expr(
        f"approx_top_k(item_name, {max_items}, {CATEGORY_ITEMS_TRACKED}) AS leaders"
    )
    return (
        build_named_item_facts(read_events(spark, data_dir), VIEW_ITEM)
        .groupBy("category")
        .agg(top_items, count("*").alias("category_views"))
        .selectExpr(
            "category", "inline(leaders) AS (item_name, views)", "category_views"
        )
        .filter(col("views") >= MIN_FREQUENT_SHARE * col("category_views"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact min/max and approximate p50, p90 and p99 order values by month and channel."""
    revenue_column = "ecommerce.purchase_revenue"
    purchases = filter_not_null(
        build_event_facts(read_events(spark, data_dir), PURCHASE), revenue_column
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        revenue_column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return purchases.groupBy(month_of("day").alias("month"), "channel").agg(
        count("*").alias("purchases"),
        F.min(revenue_column).alias("lowest"),
        F.max(revenue_column).alias("highest"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def _approx_mode(column: str) -> Column:
    """Estimate the mode. If the sketch is empty, any value is within tolerance, so use the min."""
    top_k_expr = f"approx_top_k({column}, 1, {ATTRIBUTE_VALUES_TRACKED})"
    return expr(f"if(size({top_k_expr}) > 0, {top_k_expr}[0].item, min({column}))")
