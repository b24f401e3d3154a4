"""Entity resolution: group item names into products and devices into households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from aislestats.functions.money import sum_and_round_to_cents
from aislestats.functions.text import NOT_SET, is_valid_id
from aislestats.operators.components import group_connected_members
from aislestats.operators.facts import (
    build_event_facts,
    build_named_item_facts,
    filter_not_null,
)
from aislestats.operators.skew import salted_join
from aislestats.sources.tables import read_events
from aislestats.storage.workspace import materialize


def item_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item names connected by shared ids, so a product keeps one history across renames.

    ``product`` is the minimum name in the connected component; metrics cover the whole component.
    """
    name_id_pairs = materialize(
        build_named_item_facts(read_events(spark, data_dir))
        .groupBy(
            col("item_name").alias("member"),
            when(is_valid_id("item_id"), col("item_id")).alias("link"),
        )
        .agg(F.sum("revenue").alias("revenue"))
    ).filter(col("member") != NOT_SET)
    revenue_by_name = name_id_pairs.groupBy("member").agg(
        F.sum("revenue").alias("revenue")
    )
    name_components = materialize(
        group_connected_members(name_id_pairs).join(revenue_by_name, "member")
    )
    products = name_components.groupBy("group").agg(
        F.min("member").alias("product"),
        count("*").alias("names"),
        F.sum("own_links").alias("ids"),
        sum_and_round_to_cents("revenue").cast("double").alias("product_revenue"),
    )
    return salted_join(name_components, products, ["group"]).selectExpr(
        "member AS item_name", "product", "names", "ids", "product_revenue"
    )


def visitor_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices connected by signed-in accounts into households and count their orders.

    ``household`` is the minimum device id in the connected component; metrics are per component.
    """
    events = filter_not_null(
        build_event_facts(read_events(spark, data_dir)), "user_pseudo_id"
    )
    device_activity = events.selectExpr(
        "user_pseudo_id AS member", "nullif(user_id, '') AS link", "transaction_id"
    )
    device_activity = materialize(device_activity.distinct())
    device_components = materialize(
        group_connected_members(
            materialize(device_activity.select("member", "link").distinct())
        )
    )

    order_counts = (
        salted_join(
            filter_not_null(device_activity, "transaction_id"),
            device_components,
            ["member"],
        )
        .groupBy("group")
        .agg(count_distinct("transaction_id").alias("transactions"))
    )
    households = device_components.groupBy("group").agg(
        F.min("member").alias("household"),
        count("*").alias("devices"),
        F.sum("own_links").alias("accounts"),
    )
    households = households.join(order_counts, "group", "left").fillna(
        {"transactions": 0}
    )
    return salted_join(device_components, households, ["group"]).selectExpr(
        "member AS user_pseudo_id", "household", "devices", "accounts", "transactions"
    )
