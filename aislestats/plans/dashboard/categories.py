"""Weekly dashboard tabs: time series, period-over-period summary and seasonal mix."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from aislestats.functions.dates import shard_in_period
from aislestats.functions.events import VIEW_ITEM
from aislestats.functions.money import (
    relative_change_from_prior,
    cast_decimals_to_double,
    safe_divide,
)
from aislestats.operators.facts import item_facts
from aislestats.operators.figures import (
    COMPARISON_METRIC_COLUMNS,
    METRIC_INPUT_COLUMNS,
    pivot_current_and_prior,
    compute_metrics,
)
from aislestats.periods import Period
from aislestats.plans.reports.categories import (
    seasonal_sessions,
    subcategory_series,
    weekly_figures,
)
from aislestats.settings import CATEGORY_TAB_RANGE, RUN_DAY
from aislestats.sources.tables import read_events, read_table
from aislestats.storage.workspace import resolve_output_folder, overwrite_table

# Chart lookback windows: about 15 months of weekly data and two years of monthly data.
SERIES_WEEKS = 65
MIX_MONTHS = 24


def category_tab(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = CATEGORY_TAB_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each category's metrics for the full weeks of ``period`` with the prior period.

    The chart's 65-week series is written to ``category_series`` and the summary is aggregated from
    that table, so the events are scanned only once.
    """
    weeks = period.whole_weeks()
    series = weekly_figures(
        item_facts(read_events(spark, data_dir, get_series_period(weeks)))
    )
    series = overwrite_table(
        series, resolve_output_folder(spark, output_dir), "category_series"
    )
    return summarize_weekly_series(series, "category", weeks)


def subcategory_tab(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = CATEGORY_TAB_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the same summary as ``category_tab`` for the top sub-categories and ``Other``.

    Sub-categories are ranked over the 65-week series, which is written to ``subcategory_series``.
    """
    weeks = period.whole_weeks()
    series = subcategory_series(
        item_facts(read_events(spark, data_dir, get_series_period(weeks)))
    )
    series = overwrite_table(
        series, resolve_output_folder(spark, output_dir), "subcategory_series"
    )
    return summarize_weekly_series(series, "subcategory", weeks)


def weekly_category_65w(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = RUN_DAY,
    weeks: int = SERIES_WEEKS,
) -> DataFrame:
    """Return weekly category metrics for the dashboard's default chart (last 65 full weeks)."""
    events = read_events(spark, data_dir, Period.last_weeks(run_day, weeks))
    return cast_decimals_to_double(weekly_figures(item_facts(events)))


def monthly_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = RUN_DAY,
    months: int = MIX_MONTHS,
) -> DataFrame:
    """Return category shares of viewing sessions by month of year, over the last full months."""
    return compute_seasonal_mix(
        read_events(spark, data_dir, Period.last_months(run_day, months))
    )


def live_category_days(
    spark: SparkSession, data_dir: str, *, run_day: date = RUN_DAY
) -> DataFrame:
    """Return daily category metrics from the start of the last full week through ``run_day``.

    Each day uses its finalised daily shard if there is one and intraday events otherwise, as
    recorded in ``source``. The two sources overlap, so combining them would double-count events.
    """
    period = Period(Period.last_weeks(run_day).first, run_day)
    finalized_events = read_events(spark, data_dir, period)
    intraday_events = read_table(spark, data_dir, "intraday_events").filter(
        shard_in_period(period)
    )
    # Safe to broadcast: the period has at most 14 days.
    finalized_dates = broadcast(finalized_events.select("event_date").distinct())
    pending_events = intraday_events.join(
        finalized_dates, "event_date", "left_anti"
    ).select(*finalized_events.columns)

    columns = ["day", "category", *METRIC_INPUT_COLUMNS]
    daily_facts = item_facts(finalized_events).select(
        *columns, lit("daily").alias("source")
    )
    intraday_facts = item_facts(pending_events).select(
        *columns, lit("intraday").alias("source")
    )
    daily_metrics = compute_metrics(
        daily_facts.union(intraday_facts), ["day", "category", "source"]
    )
    return cast_decimals_to_double(daily_metrics.drop("units"))


def get_series_period(weeks: Period) -> Period:
    """Return the 65 weeks ending with ``weeks``, extended if needed to cover the prior period."""
    chart_period = Period.weeks_ending(weeks.last, SERIES_WEEKS)
    return Period(min(chart_period.first, weeks.prior().first), weeks.last)


def summarize_weekly_series(
    series: DataFrame, group_column: str, weeks: Period
) -> DataFrame:
    """Aggregate a weekly series by ``group_column`` over ``weeks`` and over the prior period.

    Totals match the weekly chart, so a session that spans two weeks is counted in both.
    """
    comparison_series = series.filter(
        col("week").between(weeks.prior().first, weeks.last)
    )
    summary = pivot_current_and_prior(
        comparison_series, [group_column], col("week") >= lit(weeks.first)
    ).select(
        group_column,
        *COMPARISON_METRIC_COLUMNS,
        safe_divide("transactions", "sessions").alias("conversion"),
        relative_change_from_prior("revenue").alias("revenue_change"),
    )
    return cast_decimals_to_double(summary)


def compute_seasonal_mix(events: DataFrame) -> DataFrame:
    """Count viewing ``sessions`` by month of year and category, with their monthly ``share``."""
    month_total = F.sum("sessions").over(Window.partitionBy("month_no"))
    sessions = seasonal_sessions(item_facts(events, VIEW_ITEM))
    return sessions.withColumn("share", safe_divide("sessions", month_total))
