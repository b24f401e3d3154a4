"""Co-purchase and co-view affinities for items and sub-categories."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, lit, size, sort_array

from aislestats.functions.events import PURCHASE, VIEW_ITEM
from aislestats.functions.money import safe_divide
from aislestats.functions.text import normalize_label, is_valid_id
from aislestats.operators.bounded import create_small_dataframe
from aislestats.operators.cooccurrence import (
    find_frequent_pairs,
    find_top_cooccurring_items,
)
from aislestats.operators.facts import (
    item_facts,
    build_named_item_facts,
    filter_not_null,
)
from aislestats.operators.skew import salted_join
from aislestats.sources.tables import read_events
from aislestats.storage.workspace import materialize


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs purchased together at least twice, with confidence and lift."""
    baskets = (
        build_named_item_facts(read_events(spark, data_dir), PURCHASE)
        .filter(is_valid_id("transaction_id"))
        .selectExpr("transaction_id AS group", "item_name AS item")
    )
    return find_frequent_pairs(baskets).selectExpr(
        "item AS item_a",
        "other AS item_b",
        "shared AS baskets",
        "item_groups AS baskets_a",
        "other_groups AS baskets_b",
        "shared / item_groups AS confidence",
        "double(shared) * all_groups / (double(item_groups) * other_groups) AS lift",
    )


def also_viewed(spark: SparkSession, data_dir: str, *, listed: int = 5) -> DataFrame:
    """Return each item's top co-viewed items by shared session count, with cosine similarity."""
    views = filter_not_null(
        build_named_item_facts(read_events(spark, data_dir), VIEW_ITEM), "session_key"
    )
    session_items = views.selectExpr("session_key AS group", "item_name AS item")
    return find_top_cooccurring_items(session_items, listed).selectExpr(
        "item AS item_name",
        "rank",
        "other AS other_item",
        "shared AS sessions",
        "shared / sqrt(double(item_groups) * other_groups) AS similarity",
    )


def frequent_subcategory_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_baskets: int = 3,
    min_support: float = 0.002,
) -> DataFrame:
    """Find all sets of two or more sub-categories frequently purchased in the same transaction.

    Infrequent labels can't be part of a frequent itemset, so they are pruned before baskets are
    built for FP-growth. This bounds basket size at the mean basket size divided by ``min_support``.
    """
    sales = item_facts(read_events(spark, data_dir), PURCHASE).filter(
        is_valid_id("transaction_id")
    )
    labelled_sales = sales.select(
        "transaction_id", normalize_label("item_category2").alias("label")
    )
    basket_labels = materialize(filter_not_null(labelled_sales, "label").distinct())
    basket_count = basket_labels.select("transaction_id").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))

    frequent_labels = (
        basket_labels.groupBy("label").count().filter(col("count") >= min_count)
    )
    baskets = (
        salted_join(basket_labels, frequent_labels, ["label"], "left_semi")
        .groupBy("transaction_id")
        .agg(collect_list("label").alias("items"))
        .filter("size(items) >= 2")
    )
    itemsets = _find_frequent_itemsets(baskets.select("items"), min_count).filter(
        "size(items) >= 2"
    )
    return itemsets.select(
        array_join(sort_array("items"), "|").alias("labels"),
        size("items").alias("size"),
        col("freq").alias("baskets"),
        safe_divide("freq", lit(basket_count)).alias("support"),
    )


def _find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the ``items`` and ``freq`` of each itemset found in at least ``min_count`` baskets."""
    spark = baskets.sparkSession
    baskets = materialize(baskets)
    basket_count = baskets.count()
    if basket_count < min_count:
        return create_small_dataframe(spark, [], "items array<string>, freq bigint")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # FP-growth uses ceil(minSupport * basket_count), so subtracting 0.5 yields exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count, numPartitions=num_partitions
    )
    return fp_growth.fit(baskets).freqItemsets
