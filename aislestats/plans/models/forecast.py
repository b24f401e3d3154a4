"""Forecasts of daily viewing sessions per focus group.

A single group has too few sessions to estimate sharp seasonal patterns. Trend, day-of-week effects
and seasonality are therefore fitted to the pooled series first, followed by a smooth per-group
adjustment. Spark aggregates the events to one row per day, and each series is fitted in its own task.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lag, lit, when

from aislestats.periods import Period
from aislestats.plans.dashboard.focus import YEAR_DAYS
from aislestats.plans.merchandising.focus import focus_session_series
from aislestats.plans.models.quality import report_model_metrics
from aislestats.settings import RUN_DAY
from aislestats.sources.tables import get_covered_period, read_events, read_focus_rules
from aislestats.storage.workspace import materialize, resolve_output_folder

SHARED_HARMONICS = 8
PER_SERIES_HARMONICS = 2
HALF_LIFE_DAYS = 730
RECENT_DAYS = 28

# Ridge penalties. Level and slope are weakly regularized; harmonic penalties grow with frequency.
LEVEL_PENALTY = 1e-6
SLOPE_PENALTY = 1.0
SHAPE_PENALTY = 10.0

# Downweight outliers (promotions, outages) more than this many standard deviations from the fit.
OUTLIER_DEVIATIONS = 2.5
DAY_TO_DAY_VARIATION = 0.05
FIT_ITERATIONS = 25


def focus_sessions_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = RUN_DAY,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each focus group's sessions in ``period`` from the preceding history.

    ``period`` defaults to the last four full weeks, so the forecast can be backtested against
    actuals. Its error is saved with those of two baselines: last year's values and the recent mean.
    """
    period = period or Period.last_weeks(run_day, 4)
    covered_period = get_covered_period(read_events(spark, data_dir)) or period
    full_period = Period(min(covered_period.first, period.first), period.last)
    rules = read_focus_rules(spark, data_dir)
    series = focus_session_series(
        read_events(spark, data_dir, full_period), rules, full_period
    )
    series = materialize(series.withColumn("ahead", datediff("day", lit(period.first))))

    predictions = materialize(forecast_series(series))
    output_folder = resolve_output_folder(spark, output_dir)
    report_model_metrics(
        spark,
        output_folder,
        "focus_sessions_forecast",
        _sum_absolute_errors(predictions),
    )
    return predictions.where("ahead >= 0").select(
        "focus_key",
        date_add(lit(period.first), "ahead").alias("day"),
        col("sessions").alias("actual"),
        "forecast",
    )


def forecast_series(series: DataFrame) -> DataFrame:
    """Add a ``forecast`` of daily ``sessions`` per ``focus_key``, trained on rows with ``ahead`` < 0."""
    schema = "focus_key string, ahead int, sessions bigint, forecast double"
    pooled_forecast = (
        series.groupBy(lit("all").alias("focus_key"), "ahead")
        .agg(F.sum("sessions").alias("sessions"), lit(1.0).alias("forecast"))
        .groupBy("focus_key")
        .applyInPandas(_make_poisson_fitter(SHARED_HARMONICS), schema)
    )
    return (
        series.select("focus_key", "ahead", "sessions")
        .join(pooled_forecast.select("ahead", "forecast"), "ahead")
        .groupBy("focus_key")
        .applyInPandas(_make_poisson_fitter(PER_SERIES_HARMONICS), schema)
    )


def _make_poisson_fitter(num_harmonics: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that scales ``forecast`` by fitted trend, weekday and seasonal effects.

    The closure captures only plain values, so executors need numpy and pandas but not this package.
    """

    def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ahead")
        days_ahead = pdf["ahead"].to_numpy()
        base_forecast = pdf["forecast"].to_numpy()
        train_mask = days_ahead < 0
        counts = pdf["sessions"].to_numpy(float)[train_mask]
        if not counts.any():
            return pdf.assign(forecast=0.0)

        years = days_ahead / 365.25
        frequencies = np.arange(1, num_harmonics + 1)
        angles = 2 * np.pi * np.outer(years, frequencies)
        weekdays = np.eye(7)[days_ahead % 7]
        trend = np.vander(years, 3, increasing=True)
        design = np.column_stack([trend, weekdays, np.sin(angles), np.cos(angles)])
        shape_penalties = SHAPE_PENALTY * np.concatenate(
            [np.ones(1 + 7), frequencies, frequencies]
        )
        ridge = np.diag([LEVEL_PENALTY, SLOPE_PENALTY, *shape_penalties])
        recency_weights = 0.5 ** (-days_ahead[train_mask] / HALF_LIFE_DAYS)

        mean = counts + 0.5
        for _ in range(FIT_ITERATIONS):
            deviations = np.abs(counts - mean) / np.sqrt(
                mean + (DAY_TO_DAY_VARIATION * mean) ** 2
            )
            robust_weights = (
                OUTLIER_DEVIATIONS / np.maximum(deviations, OUTLIER_DEVIATIONS)
            ) ** 2
            weighted_design = design[train_mask].T * (
                recency_weights * robust_weights * mean
            )
            working_response = (
                np.log(mean / base_forecast[train_mask]) + (counts - mean) / mean
            )
            coefficients = np.linalg.solve(
                weighted_design @ design[train_mask] + ridge,
                weighted_design @ working_response,
            )
            forecast = base_forecast * np.exp(np.clip(design @ coefficients, -30, 30))
            mean = forecast[train_mask]
        return pdf.assign(forecast=forecast)

    return fit_series


def _sum_absolute_errors(predictions: DataFrame) -> dict:
    """Return the sum of absolute errors for the model and each of the two baselines."""
    focus_window = Window.partitionBy("focus_key")
    recent_sessions = when(col("ahead").between(-RECENT_DAYS, -1), col("sessions"))
    forecasts = {
        "model_error": col("forecast"),
        "last_year_error": lag("sessions", YEAR_DAYS, 0).over(
            focus_window.orderBy("ahead")
        ),
        "recent_mean_error": F.sum(recent_sessions.otherwise(0)).over(focus_window)
        / RECENT_DAYS,
    }
    errors = [
        F.sum(F.abs(col(name) - col("sessions"))).alias(name) for name in forecasts
    ]
    return (
        predictions.withColumns(forecasts)
        .where("ahead >= 0")
        .agg(*errors)
        .first()
        .asDict()
    )
