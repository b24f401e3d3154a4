"""Revenue checks: overstatement from duplicate purchases, and discrepancies between reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    struct,
    when,
)

from aislestats.functions.events import PURCHASE
from aislestats.functions.money import (
    round_to_cents,
    sum_amount_array,
    cast_decimals_to_double,
    sum_and_round_to_cents,
)
from aislestats.functions.text import is_valid_id
from aislestats.operators.facts import build_event_facts
from aislestats.sources.tables import read_events


def duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with duplicate purchase events, and the revenue they overstate.

    ``reported`` sums all events, as the reports do. ``kept`` is the revenue of the earliest event,
    with timestamp ties broken by highest revenue.
    """
    purchases = build_event_facts(read_events(spark, data_dir), PURCHASE)
    purchases = purchases.filter(is_valid_id("transaction_id"))
    earliest_revenue = min_by("revenue", struct("event_timestamp", -col("revenue")))
    transactions = purchases.groupBy("transaction_id").agg(
        count("*").alias("sends"),
        F.min("event_timestamp").alias("first_us"),
        F.max("event_timestamp").alias("last_us"),
        count_distinct("event_date").alias("days"),
        count_distinct("user_pseudo_id").alias("visitors"),
        sum_and_round_to_cents("revenue").alias("reported"),
        round_to_cents(earliest_revenue).alias("kept"),
    )
    duplicates = transactions.filter("sends >= 2").withColumn(
        "overstated", expr("reported - kept")
    )
    return cast_decimals_to_double(duplicates)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily event-level revenue (channel report) with item-level revenue (other reports).

    Differences come from purchases without items, totals ``above`` their item sum (delivery) and
    totals ``below`` it (vouchers). Items are summed within each event to avoid shuffling item rows.
    """
    purchases = build_event_facts(read_events(spark, data_dir), PURCHASE).select(
        "day",
        "revenue",
        sum_amount_array("items.item_revenue").alias("of_items"),
        expr("coalesce(array_size(items.item_revenue), 0) = 0 AS is_itemless"),
    )
    revenue_diff = when(
        ~col("is_itemless"), round_to_cents("revenue") - round_to_cents("of_items")
    )
    daily_totals = purchases.groupBy("day").agg(
        count("*").alias("purchases"),
        sum_and_round_to_cents("revenue").alias("event_revenue"),
        sum_and_round_to_cents("of_items").alias("item_revenue"),
        (sum_and_round_to_cents("revenue") - sum_and_round_to_cents("of_items")).alias(
            "difference"
        ),
        count_if("is_itemless").alias("itemless"),
        sum_and_round_to_cents(when(col("is_itemless"), col("revenue"))).alias(
            "itemless_revenue"
        ),
        count_if(revenue_diff > 0).alias("above"),
        count_if(revenue_diff < 0).alias("below"),
    )
    return cast_decimals_to_double(daily_totals)
