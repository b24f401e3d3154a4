"""Price changes, discounts and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

from aislestats.functions.dates import month_of, week_of
from aislestats.functions.events import PURCHASE, VIEW_ITEM, is_event
from aislestats.functions.money import (
    to_decimal_amount,
    round_to_cents,
    cast_decimals_to_double,
    safe_divide,
    total,
    sum_and_round_to_cents,
)
from aislestats.functions.text import NOT_SET
from aislestats.operators.facts import (
    item_facts,
    build_named_item_facts,
    filter_not_null,
)
from aislestats.operators.modes import most_frequent
from aislestats.sources.tables import read_events


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which an item's price changed, with views and units before and after.

    The weekly price is the mode, so an outlier doesn't register as a change. The ``_before``
    columns describe the item's previous week with a price. Rows with a null price are excluded,
    as are rows named ``(not set)``, a placeholder shared by many different items.
    """
    item_facts = filter_not_null(
        build_named_item_facts(read_events(spark, data_dir)), "price"
    )
    weekly_prices = (
        item_facts.filter(col("item_name") != NOT_SET)
        .groupBy("item_name", week_of("day").alias("week"), "price")
        .agg(
            count("*").alias("hits"),
            count_if(is_event(VIEW_ITEM)).alias("views"),
            total("units").alias("units"),
        )
        .groupBy("item_name", "week")
        .agg(
            most_frequent("price").alias("price"),
            F.sum("views").alias("views"),
            F.sum("units").alias("units"),
        )
    )
    # Each item's window partition holds at most one row per week.
    item_window = Window.partitionBy("item_name").orderBy("week")
    lag_columns = {
        f"{column}_before": lag(column).over(item_window)
        for column in ("week", "price", "views", "units")
    }
    return weekly_prices.withColumns(lag_columns).filter("price != price_before")


def category_gross_to_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's monthly revenue into sales and refunds, and sum its discounts.

    The reports show only ``net_revenue``, in which exchanges cancel out. A sale's discount is
    price times units minus revenue, with price and revenue both rounded to cents.
    """
    revenue, units = col("revenue"), col("units")
    discount = round_to_cents(to_decimal_amount("price")) * units - round_to_cents(
        revenue
    )
    is_discounted = (revenue > 0) & (units > 0) & (discount > 0)
    sales = item_facts(read_events(spark, data_dir), PURCHASE)
    monthly_totals = sales.groupBy(month_of("day").alias("month"), "category").agg(
        sum_and_round_to_cents(when(revenue > 0, revenue)).alias("sales"),
        sum_and_round_to_cents(when(revenue < 0, -revenue)).alias("refunds"),
        sum_and_round_to_cents(revenue).alias("net_revenue"),
        total(when(is_discounted, discount)).alias("discounts"),
        total(when(units > 0, units)).alias("units_sold"),
        total(when(units < 0, -units)).alias("units_returned"),
    )
    return cast_decimals_to_double(
        monthly_totals.withColumn(
            "return_rate", safe_divide("units_returned", "units_sold")
        )
    )
