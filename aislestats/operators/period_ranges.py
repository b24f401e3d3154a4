"""Metrics for many overlapping periods from a single pass over the facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lag, sequence

from aislestats.functions.dates import month_index
from aislestats.functions.money import total, sum_and_round_to_cents
from aislestats.operators.figures import (
    SESSION_KIND,
    TRANSACTION_KIND,
    aggregate_partial_metrics,
)

PERIOD_KEYS = ["period_from", "period_to"]


def join_to_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each row of a daily summary to every period that contains its ``day``.

    Using the month as the join key turns the range join into an equi-join.
    """
    months = explode(sequence(month_index("period_from"), month_index("period_to")))
    return (
        daily.withColumn("_month", month_index("day"))
        .join(periods.withColumn("_month", months), "_month")
        .filter("day BETWEEN period_from AND period_to")
        .drop("_month")
    )


def compute_metrics_by_period(
    facts: DataFrame, keys: Sequence[str], periods: DataFrame
) -> DataFrame:
    """Compute exact ``sessions``, ``transactions`` and ``revenue`` per ``keys`` and period.

    ``periods`` must be distinct. A session counts on its first active day in a period, that is, when
    its previous active day is null or before the period. Facts can therefore be aggregated by day
    and previous day before the join, so the cost barely grows with the number of periods.
    """
    day_window = Window.partitionBy(*keys, "kind", "counted").orderBy("day")
    daily = (
        aggregate_partial_metrics(facts, [*keys, "day"])
        .withColumn("day_before", lag("day").over(day_window))
        .groupBy(*keys, "kind", "day", "day_before")
        .agg(count("counted").alias("values"), F.sum("revenue").alias("revenue"))
    )

    def build_first_seen_expr(kind: int) -> str:
        return (
            f"if(kind = {kind} AND coalesce(day_before < period_from, true), values, 0)"
        )

    return (
        join_to_periods(daily, periods)
        .groupBy(*PERIOD_KEYS, *keys)
        .agg(
            total(expr(build_first_seen_expr(SESSION_KIND))).alias("sessions"),
            total(expr(build_first_seen_expr(TRANSACTION_KIND))).alias("transactions"),
            sum_and_round_to_cents("revenue").alias("revenue"),
        )
    )
