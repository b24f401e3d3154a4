"""Resumable month-by-month backfill of the daily category table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislestats.functions.dates import shard_in_period, month_of
from aislestats.operators.facts import item_facts
from aislestats.operators.figures import compute_metrics
from aislestats.periods import Period
from aislestats.session import run_concurrently
from aislestats.settings import BACKFILL_START, RUN_DAY
from aislestats.sources.tables import read_events
from aislestats.storage import files
from aislestats.storage.partitioned_table import PartitionedTable
from aislestats.storage.progress import ProgressCheckpoint
from aislestats.storage.workspace import resolve_output_folder

log = logging.getLogger(__name__)

_DAILY_CATEGORY_SCHEMA = (
    "day date, category string, sessions bigint, transactions bigint, units bigint, "
    "revenue double, month string"
)


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = RUN_DAY,
    history_start: date = BACKFILL_START,
    history_end: date | None = None,
    months_at_once: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the daily category metrics for a date range, skipping completed months.

    ``history_end`` defaults to the last Sunday before ``run_day``. A month and the dates it covers
    are checkpointed only after its write succeeds. A month is therefore reprocessed if its write
    was interrupted, or if a later run requests dates that its checkpoint does not cover.
    """
    backfill_period = Period(
        history_start, history_end or Period.last_weeks(run_day).last
    )
    path = files.join(resolve_output_folder(spark, output_dir), "category_days")
    table = PartitionedTable(spark, path, _DAILY_CATEGORY_SCHEMA, "month")
    checkpoint = ProgressCheckpoint(spark, path)
    # Including event_date in the grouping keys lets the shard filter push down to the scan.
    daily_metrics = compute_metrics(
        item_facts(read_events(spark, data_dir)), ["event_date", "day", "category"]
    )
    daily_metrics = daily_metrics.withColumn("month", month_of("day"))

    def backfill_month(period: Period) -> str:
        month = f"{period.first:%Y-%m}"
        if checkpoint_value := checkpoint.get(month):
            completed_period = Period.parse(checkpoint_value)
            period = Period(
                min(period.first, completed_period.first),
                max(period.last, completed_period.last),
            )
            if period == completed_period:
                return month
        table.replace(daily_metrics.filter(shard_in_period(period)), [month])
        checkpoint.record({month: str(period)})
        log.info("filled %s", period)
        return month

    months = run_concurrently(
        spark, backfill_month, backfill_period.months(), months_at_once
    )
    stored_metrics = table.read(months)
    return stored_metrics.filter(
        stored_metrics["day"].between(backfill_period.first, backfill_period.last)
    ).drop("month")
