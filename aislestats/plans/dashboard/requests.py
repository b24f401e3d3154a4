"""Resolve dashboard requests to date ranges and compute their focus totals in one batch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    least,
    lit,
    trunc,
    when,
)

from aislestats.functions.dates import shard_in_any_period
from aislestats.functions.focus import FocusRule, focus_keys_array, rules_fingerprint
from aislestats.operators.bounded import MAX_CALENDAR_VALUES, collect_at_most
from aislestats.operators.facts import filter_to_focus_groups, item_facts
from aislestats.operators.period_ranges import PERIOD_KEYS, compute_metrics_by_period
from aislestats.periods import Period
from aislestats.sources.tables import read_events, read_focus_rules, read_table
from aislestats.storage import files
from aislestats.storage.partitioned_table import SummaryTable
from aislestats.storage.workspace import materialize, resolve_output_folder

_METRIC_COLUMNS = ["sessions", "transactions", "revenue"]
_TOTALS_SCHEMA = "period string, focus_key string, sessions bigint, transactions bigint, revenue double"


def period_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's period, prior period and the full-week ranges used by weekly tabs."""
    return resolve_requests(read_table(spark, data_dir, "period_requests")).select(
        "request_id",
        "valid",
        *PERIOD_KEYS,
        "prior_from",
        "prior_to",
        "week_from",
        "week_to",
        "week_prior_from",
    )


def requested_period_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return focus totals for each valid request and its prior period, cached by period.

    Only periods that are missing from the cache or have a forced refresh are computed, in a single
    pass over their dates. Changing the focus rules starts a new cache.
    """
    rules = read_focus_rules(spark, data_dir)
    path = files.join(
        resolve_output_folder(spark, output_dir),
        "period_totals",
        rules_fingerprint(rules),
    )
    totals_table = SummaryTable(spark, path, _TOTALS_SCHEMA, "period")

    stack_expr = "stack(2, true, period_from, period_to, false, prior_from, prior_to)"
    requested_periods = read_valid_requests(spark, data_dir).selectExpr(
        "request_id",
        "force_refresh",
        f"{stack_expr} AS (is_current, period_from, period_to)",
    )
    requested_periods = requested_periods.withColumn(
        "period", concat_ws("..", *PERIOD_KEYS)
    )
    needs_refresh = col("force_refresh") | ~col("period").isin(
        totals_table.partitions()
    )
    pending_periods = materialize(
        requested_periods.filter(needs_refresh)
        .select("period", *PERIOD_KEYS)
        .distinct()
    )
    if not pending_periods.isEmpty():
        totals_table.replace(
            _aggregate_focus_totals(
                _filter_to_periods(read_events(spark, data_dir), pending_periods),
                rules,
                pending_periods,
            )
        )

    metric_exprs = [
        expr(f"max({metric}) FILTER (WHERE {condition}) AS {metric}{suffix}")
        for suffix, condition in (("", "is_current"), ("_prior", "NOT is_current"))
        for metric in _METRIC_COLUMNS
    ]
    return (
        requested_periods.join(totals_table.read(), "period")
        .groupBy("request_id", "focus_key")
        .agg(*metric_exprs)
    )


def read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid requests with their resolved date ranges."""
    return resolve_requests(read_table(spark, data_dir, "period_requests")).filter(
        "valid"
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and date ranges to each request, using the same rules as ``Period``.

    A request is custom if it has both dates and no preset. Otherwise it covers ``preset_weeks``
    full weeks (default 1). Reversed dates and presets below 1 are invalid and get null ranges.
    """
    is_custom = expr(
        "preset_weeks IS NULL AND date_from IS NOT NULL AND date_to IS NOT NULL"
    )
    num_weeks = coalesce("preset_weeks", lit(1))
    request_week_start = _week_start(col("requested_on"))
    start_date = when(is_custom, col("date_from")).otherwise(
        date_sub(request_week_start, num_weeks * 7)
    )
    end_date = when(is_custom, col("date_to")).otherwise(
        date_sub(request_week_start, 1)
    )
    is_valid = when(is_custom, col("date_from") <= col("date_to")).otherwise(
        num_weeks >= 1
    )

    last_sunday = date_sub(_week_start(date_add("period_to", 1)), 1)
    first_monday = _week_start(date_add("period_from", 6))
    return (
        requests.withColumns(
            {
                "valid": is_valid,
                "period_from": when(is_valid, start_date),
                "period_to": when(is_valid, end_date),
            }
        )
        .withColumns(
            {
                "prior_from": _prior_period_start("period_from", "period_to"),
                "prior_to": date_sub("period_from", 1),
                "week_from": least(first_monday, date_sub(last_sunday, 6)),
                "week_to": last_sunday,
            }
        )
        .withColumn("week_prior_from", _prior_period_start("week_from", "week_to"))
    )


def _week_start(day: Column) -> Column:
    return trunc(day, "week")


def _prior_period_start(start_column: str, end_column: str) -> Column:
    return date_sub(start_column, datediff(end_column, start_column) + 1)


def _filter_to_periods(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter events to the shards in any of ``periods``, using partition pruning."""
    # Clamp to date.min: a very long period's prior period can start, or even end, before year 1.
    start_date, end_date = (
        expr(f"greatest({column}, DATE '{date.min}')") for column in PERIOD_KEYS
    )
    longest_periods = periods.groupBy(start_date).agg(F.max(end_date))
    date_ranges = collect_at_most(
        longest_periods, MAX_CALENDAR_VALUES, "first days of periods"
    )
    return events.filter(
        shard_in_any_period(Period(*date_range) for date_range in date_ranges)
    )


def _aggregate_focus_totals(
    events: DataFrame, rules: Sequence[FocusRule], periods: DataFrame
) -> DataFrame:
    """Return one row per period and focus rule, zero-filling groups with no item entries."""
    metrics = compute_metrics_by_period(
        filter_to_focus_groups(item_facts(events), rules), ["focus_key"], periods
    )
    spine = periods.withColumn("focus_key", explode(focus_keys_array(rules)))
    return spine.join(metrics, [*PERIOD_KEYS, "focus_key"], "left").fillna(
        0, _METRIC_COLUMNS
    )
