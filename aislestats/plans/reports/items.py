"""The item report: a period's top items compared with the prior period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from aislestats.operators.facts import build_named_item_facts, with_focus_key
from aislestats.operators.figures import METRIC_COLUMNS, compute_metrics_with_prior
from aislestats.operators.modes import pivot_attribute_modes
from aislestats.periods import Period
from aislestats.plans.reports.layout import published
from aislestats.settings import RUN_DAY
from aislestats.sources.tables import read_events, read_focus_rules
from aislestats.storage.json_files import publish_array
from aislestats.storage.workspace import materialize, resolve_output_folder

# How many items the report lists, and the attributes that it shows for each.
MAX_REPORT_ITEMS = 1_500
ATTRIBUTES = ["item_id", "category", "subcategory", "brand", "focus_key"]


def items_wow(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = RUN_DAY,
    period: Period | None = None,
    listed: int = MAX_REPORT_ITEMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the most viewed items week on week, with their most frequent attributes.

    ``period`` defaults to the last full week before ``run_day``.
    """
    period = period or Period.last_weeks(run_day)
    events = read_events(spark, data_dir, period.with_prior())
    facts = with_focus_key(
        build_named_item_facts(events), read_focus_rules(spark, data_dir)
    )
    report = build_items_report(facts, period.first, listed)
    return publish_array(report, resolve_output_folder(spark, output_dir), "items_wow")


def build_items_report(
    facts: DataFrame, period_start: date, listed: int = MAX_REPORT_ITEMS
) -> DataFrame:
    """Build the item report for the period from ``period_start``, formatted and sorted for output.

    ``facts`` holds the named item entries of the current and prior periods, with focus keys. An
    item qualifies if it was viewed in the current period or sold in either, and is ranked by
    sessions, then revenue, then name. Attributes are computed only for the top ``listed`` items.
    """
    sort_order = [desc("sessions"), desc("revenue"), "item_name"]
    top_items = materialize(
        compute_metrics_with_prior(facts, ["item_name"], period_start)
        .filter("sessions > 0 OR revenue > 0 OR revenue_prior > 0")
        .orderBy(*sort_order)
        .limit(listed)
    )
    top_item_facts = facts.join(broadcast(top_items), "item_name", "left_semi")
    attribute_modes = pivot_attribute_modes(
        top_item_facts, ["item_name"], {name: name for name in ATTRIBUTES}
    )
    report = attribute_modes.join(broadcast(top_items), "item_name").orderBy(
        *sort_order
    )
    prior_columns = [f"{metric}_prior" for metric in METRIC_COLUMNS]
    return published(report, "item_name", *ATTRIBUTES, *METRIC_COLUMNS, *prior_columns)
