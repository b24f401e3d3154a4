"""Event name constants and expressions that extract values from nested event fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    transform,
    unix_micros,
    when,
)

from aislestats.functions.text import label

# Event names as sent by the tracker. Matching is exact: other spellings are different events.
SESSION_START = "session_start"
SEARCH = "search"
VIEW_ITEM_LIST = "view_item_list"
VIEW_ITEM = "view_item"
ADD_TO_CART = "add_to_cart"
BEGIN_CHECKOUT = "begin_checkout"
PURCHASE = "purchase"

SESSION_PARAM = "ga_session_id"
UNASSIGNED = "Unassigned"


def is_event(*event_names: str) -> Column:
    """Check whether the event name exactly matches one of ``event_names``."""
    return col("event_name").isin(*event_names)


def when_event(event_name: str, column: str) -> Column:
    """Return ``column`` for matching events and null otherwise, for conditional aggregation."""
    return when(is_event(event_name), col(column))


def param(key: str, value_field: str) -> Column:
    """Extract ``value_field`` from the first event parameter named ``key``, or null if absent.

    Unlike ``filter`` with a lambda, a positional lookup supports codegen and lets the scan prune
    the other value fields.
    """
    position = array_position("event_params.key", key).cast("int")
    return get(col(f"event_params.value.{value_field}"), position - 1)


def session_id() -> Column:
    """Return the session ID, which is unique only within a visitor."""
    return param(SESSION_PARAM, "int_value")


def session_number() -> Column:
    """Return the visitor's 1-based session sequence number, as counted by their device."""
    return param("ga_session_number", "int_value")


def session_key() -> Column:
    """Return ``<visitor>-<session id>``, or null if either is missing so that counts exclude it."""
    return concat("user_pseudo_id", lit("-"), session_id().cast("string"))


def first_viewed_category() -> Column:
    """Return a view's first category in sort order; null for views without items or other events."""
    return array_min(transform(when_event(VIEW_ITEM, "items.item_category"), label))


def feed_delay_us() -> Column:
    """Return the latency from event time to live feed arrival. Clock skew can make it negative."""
    return unix_micros("received_at") - col("event_timestamp")


def channel() -> Column:
    """Return the raw marketing channel, defaulting to ``Unassigned`` only when it is null."""
    return coalesce(
        "session_traffic_source_last_click.cross_channel_campaign.default_channel_group",
        lit(UNASSIGNED),
    )
