"""Metrics shared by all reports: sessions, items viewed, transactions, units and revenue.

Browsing rows contribute a session and purchases a transaction, never both, so one ``counted``
column serves both distinct counts. This needs one scan and no join, and avoids Spark's Expand step,
which copies every row for each distinct aggregate. The first shuffle is by group *and* counted
value, so a skewed category is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, when

from aislestats.functions.events import PURCHASE, is_event
from aislestats.functions.money import total, sum_and_round_to_cents

# Values of ``kind``, which identifies what ``counted`` holds in a partial metrics row.
SESSION_KIND, ITEM_KIND, TRANSACTION_KIND = range(3)

# The fact columns required to compute the metrics.
METRIC_INPUT_COLUMNS = [
    "event_name",
    "session_key",
    "transaction_id",
    "units",
    "revenue",
]
PARTIAL_METRICS_SCHEMA = "kind int, counted string, units bigint, revenue decimal(38,9)"
METRIC_COLUMNS = ["sessions", "transactions", "units", "revenue"]
COMPARISON_METRIC_COLUMNS = [
    "sessions",
    "transactions",
    "revenue",
    "sessions_prior",
    "transactions_prior",
    "revenue_prior",
]


def compute_metrics(
    facts: DataFrame, keys: Sequence[str], *, count_items: bool = False
) -> DataFrame:
    """Compute ``sessions``, ``transactions``, ``units`` and ``revenue`` per ``keys``.

    Sessions come from non-purchase rows and the other metrics from purchases; each is zero if its
    rows are absent. Revenue is rounded to cents. Duplicate rows add to the sums but not to the
    distinct counts. ``count_items`` adds ``items_viewed``, the distinct count of raw item names.
    """
    partials = aggregate_partial_metrics(facts, keys, count_items=count_items)
    return finalize_metrics(partials, keys, count_items=count_items)


def aggregate_partial_metrics(
    facts: DataFrame, keys: Sequence[str], *, count_items: bool = False
) -> DataFrame:
    """Pre-aggregate facts to one row per group and distinct value to be counted."""
    return merge_partial_metrics(
        to_partial_metrics(facts, count_items=count_items), keys
    )


def to_partial_metrics(facts: DataFrame, *, count_items: bool = False) -> DataFrame:
    """Add the ``kind`` and ``counted`` columns to the facts.

    Partial metrics already have both, so finer-grained partials can be passed in place of facts.
    """
    if "counted" in facts.columns:
        return facts if count_items else facts.filter(col("kind") != ITEM_KIND)
    is_purchase = is_event(PURCHASE)
    if count_items:
        values = when(is_purchase, array("transaction_id")).otherwise(
            array("session_key", "sent_name")
        )
        facts = facts.select("*", posexplode(values).alias("slot", "counted"))
        browsing_kind = when(col("slot") == 0, SESSION_KIND).otherwise(ITEM_KIND)
    else:
        counted = when(is_purchase, col("transaction_id")).otherwise(col("session_key"))
        facts = facts.withColumn("counted", counted)
        browsing_kind = lit(SESSION_KIND)
    kind = when(is_purchase, TRANSACTION_KIND).otherwise(browsing_kind)
    return facts.withColumn("kind", kind)


def merge_partial_metrics(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up partial metrics from several batches or finer-grained groups to ``keys``."""
    return partials.groupBy(*keys, "kind", "counted").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )


def finalize_metrics(
    partials: DataFrame, keys: Sequence[str], *, count_items: bool = False
) -> DataFrame:
    """Aggregate partial metrics into the final metrics described in ``compute_metrics``."""
    item_aggs = (
        [count_values_of_kind(ITEM_KIND).alias("items_viewed")] if count_items else []
    )
    return partials.groupBy(*keys).agg(
        count_values_of_kind(SESSION_KIND).alias("sessions"),
        *item_aggs,
        count_values_of_kind(TRANSACTION_KIND).alias("transactions"),
        total("units").alias("units"),
        sum_and_round_to_cents("revenue").alias("revenue"),
    )


def count_values_of_kind(kind: int) -> Column:
    """Return an aggregate over partial metrics that counts the non-null values of one kind."""
    return count(when(col("kind") == kind, col("counted")))


def compute_metrics_with_prior(
    facts: DataFrame, keys: Sequence[str], first_day: date
) -> DataFrame:
    """Compute metrics from ``first_day`` onwards, with ``_prior`` columns for earlier days.

    Sessions and transactions count once per period, even if they span several days.
    """
    flagged = facts.withColumn("is_current", col("day") >= lit(first_day))
    return pivot_current_and_prior(
        compute_metrics(flagged, [*keys, "is_current"]), keys, col("is_current")
    )


def pivot_current_and_prior(
    df: DataFrame, keys: Sequence[str], is_current: Column
) -> DataFrame:
    """Sum final metrics per ``keys``, pivoting them into current and ``_prior`` columns."""
    condition_by_suffix = {"": is_current, "_prior": ~is_current}
    return df.groupBy(*keys).agg(
        *[
            total(when(condition, col(metric))).alias(metric + suffix)
            for suffix, condition in condition_by_suffix.items()
            for metric in METRIC_COLUMNS
        ]
    )
