"""Flatten nested events into the labelled fact tables that nearly every job starts from.

These functions add every column that any job needs. Catalyst prunes the columns a job does not
use, including the underlying nested Parquet fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from aislestats.functions import text
from aislestats.functions.dates import parse_shard_date
from aislestats.functions.events import (
    PURCHASE,
    SESSION_START,
    VIEW_ITEM,
    channel,
    is_event,
    when_event,
    session_id,
    session_key,
)
from aislestats.functions.focus import FocusRule, focus_key
from aislestats.functions.money import to_decimal_amount
from aislestats.sources.schema import ITEM_SCHEMA

SESSION_KEYS = ["user_pseudo_id", "session_id"]
ORDER_KEYS = ["user_pseudo_id", "transaction_id"]


def build_event_facts(events: DataFrame, *event_names: str) -> DataFrame:
    """Return the events matching ``event_names`` (default: all) with flattened columns added.

    Adds ``day``, ``session_id``, ``session_key`` and ``channel``, plus ``transaction_id`` and
    ``revenue`` (the purchase total as a decimal), which are null for non-purchase events.
    """
    filtered_events = events.filter(is_event(*event_names)) if event_names else events
    return filtered_events.withColumns(_event_columns())


def build_channel_facts(events: DataFrame) -> DataFrame:
    """Return the channel report facts: session starts, and purchases with or without items."""
    facts = build_event_facts(events, SESSION_START, PURCHASE)
    return facts.withColumn("units", lit(None).cast("long"))


def item_facts(events: DataFrame, *event_names: str) -> DataFrame:
    """Return one row per item entry for ``event_names`` (default: item views and purchases).

    In addition to the ``build_event_facts`` columns, each row has the raw item fields (the name as
    ``sent_name``), the entry's position ``entry_no``, and the cleaned ``item_name``, ``brand``,
    ``category``, ``subcategory`` and ``range_name``. ``units`` and ``revenue`` are item-level and
    null for non-purchase events. Events without items are dropped.
    """
    facts = build_event_facts(events, *(event_names or (VIEW_ITEM, PURCHASE)))
    # Exploding the item structs would defeat nested column pruning. Instead, project one array per
    # field, explode one and index the rest by position, so the scan reads only the fields in use.
    with_arrays = facts.withColumns(_item_field_arrays()).drop("items")
    items = with_arrays.selectExpr(
        "*", "posexplode(item_category_list) AS (position, item_category)"
    )
    items = items.withColumns(_entry_fields()).drop("position", *_item_field_arrays())
    return items.withColumns(_entry_labels())


def build_named_item_facts(events: DataFrame, *event_names: str) -> DataFrame:
    """Return item facts, excluding entries whose item name is blank or null."""
    return item_facts(events, *event_names).filter(
        text.trim_whitespace("sent_name") != ""
    )


def build_orders(events: DataFrame) -> DataFrame:
    """Deduplicate purchases to one row per non-null visitor ID and valid transaction ID.

    ``day`` and ``at_us`` are the earliest among the duplicates, and ``value`` is the highest total.
    """
    return (
        filter_not_null(build_event_facts(events, PURCHASE), "user_pseudo_id")
        .filter(text.is_valid_id("transaction_id"))
        .groupBy(*ORDER_KEYS)
        .agg(
            F.min("day").alias("day"),
            F.min("event_timestamp").alias("at_us"),
            F.max("revenue").alias("value"),
        )
    )


def with_focus_key(facts: DataFrame, rules: Sequence[FocusRule]) -> DataFrame:
    """Add ``focus_key`` to item facts. It is null for items outside the focus groups."""
    return facts.withColumn("focus_key", focus_key(rules))


def filter_to_focus_groups(facts: DataFrame, rules: Sequence[FocusRule]) -> DataFrame:
    """Return the item facts that belong to a focus group, with ``focus_key`` added."""
    return filter_not_null(with_focus_key(facts, rules), "focus_key")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


# Building a Column takes several JVM calls, so these constant expressions are cached.


@cache
def _event_columns() -> dict[str, Column]:
    return {
        "day": parse_shard_date(col("event_date")),
        "session_id": session_id(),
        "session_key": session_key(),
        "channel": channel(),
        "transaction_id": when_event(PURCHASE, "ecommerce.transaction_id"),
        "revenue": when(
            is_event(PURCHASE), to_decimal_amount("ecommerce.purchase_revenue")
        ),
    }


@cache
def _item_field_arrays() -> dict[str, Column]:
    return {f"{field}_list": col(f"items.{field}") for field in ITEM_SCHEMA.names}


@cache
def _entry_fields() -> dict[str, Column]:
    indexed_fields = [field for field in ITEM_SCHEMA.names if field != "item_category"]
    columns = {field: get(f"{field}_list", "position") for field in indexed_fields}
    return {**columns, "entry_no": col("position") + 1}


@cache
def _entry_labels() -> dict[str, Column]:
    is_purchase = is_event(PURCHASE)
    return {
        "sent_name": col("item_name"),
        "item_name": text.trim_to_null("item_name"),
        "brand": text.trim_to_null("item_brand"),
        "category": text.label("item_category"),
        "subcategory": text.label("item_category2"),
        "range_name": text.product_range_name("item_brand", "item_name"),
        "units": when(is_purchase, coalesce("quantity", lit(1))),
        "revenue": when(is_purchase, to_decimal_amount("item_revenue")),
    }
