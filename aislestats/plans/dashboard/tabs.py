"""Entry point for all dashboard tabs, which are computed on first use and cached by period."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, to_json
from pyspark.sql.types import StructType

from aislestats.functions.dates import shard_in_period
from aislestats.functions.events import PURCHASE
from aislestats.functions.focus import FocusRule, rules_fingerprint
from aislestats.functions.money import cast_decimals_to_double
from aislestats.operators.facts import (
    filter_to_focus_groups,
    item_facts,
    build_named_item_facts,
    with_focus_key,
)
from aislestats.periods import Period
from aislestats.plans.dashboard import categories, comparisons, focus
from aislestats.plans.dashboard.requests import read_valid_requests
from aislestats.plans.dashboard.series import SeriesStore
from aislestats.plans.reports.categories import leaders_and_other
from aislestats.plans.reports.channels import channels_report
from aislestats.plans.reports.focus import focus_breakdown_report
from aislestats.plans.reports.items import build_items_report
from aislestats.plans.reports.layout import with_long_names
from aislestats.session import run_concurrently
from aislestats.settings import RUN_DAY
from aislestats.sources.tables import read_events, read_focus_rules
from aislestats.storage import files
from aislestats.storage.workspace import (
    resolve_output_folder,
    scratch_scope,
    overwrite_table,
)

log = logging.getLogger(__name__)

Panels = dict[str, DataFrame]


def live_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    request_id: int | None = None,
    tab: str | None = None,
    refresh: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one ``tab``, or all tabs, for a period, with one JSON ``record`` per panel row.

    The period comes from, in order of precedence: ``period``, the request with ``request_id``, the
    latest valid request, or the last full week. ``reused`` indicates a cache hit. Tabs are
    recomputed if ``refresh`` or the request's ``force_refresh`` is set.
    """
    if period is None:
        period, force_refresh = _resolve_requested_period(spark, data_dir, request_id)
        refresh = refresh or force_refresh
    dashboard = Dashboard(spark, data_dir, resolve_output_folder(spark, output_dir))

    def build_tab_records(tab_name: str) -> DataFrame:
        result = dashboard.tab(tab_name, period, refresh=refresh)
        record = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")
        panels = [
            panel_df.select(lit(panel_name).alias("panel"), record)
            for panel_name, panel_df in result.panels.items()
        ]
        return reduce(DataFrame.union, panels).select(
            lit(period.first).alias("period_from"),
            lit(period.last).alias("period_to"),
            lit(tab_name).alias("tab"),
            "panel",
            lit(result.reused).alias("reused"),
            "record",
        )

    tab_names = [tab] if tab else list(TAB_BUILDERS)
    return reduce(
        DataFrame.union,
        run_concurrently(spark, build_tab_records, tab_names, at_once=len(tab_names)),
    )


@dataclass(frozen=True)
class TabResult:
    """A tab's panels and whether they were already cached."""

    panels: Panels
    reused: bool


class Dashboard:
    """Serves tabs for one set of input tables, with a cache that persists across applications.

    A tab's panels are written to a new directory and committed by writing a small index file, so
    readers never see panels from different runs and a failed refresh leaves the old tab intact.
    The charts' time series are shared across periods, so computing a new period scans little more
    than its own date range.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._store_dir = store_dir
        self._rules = read_focus_rules(spark, data_dir)
        self._folder = files.join(store_dir, "tabs", rules_fingerprint(self._rules))

    def tab(self, tab_name: str, period: Period, *, refresh: bool = False) -> TabResult:
        """Return a tab for ``period``, computing it only on a cache miss or if ``refresh`` is set.

        Passing a focus key returns that group's page. Pages are filtered from the ``focus`` tab, so
        requesting one caches all of them.
        """
        if tab_name in TAB_BUILDERS:
            return self._serve(tab_name, period, refresh)
        focus_keys = [rule.focus_key for rule in self._rules]
        if tab_name not in focus_keys:
            raise ValueError(
                f"unknown tab {tab_name!r}; choose from {', '.join([*TAB_BUILDERS, *focus_keys])}"
            )
        focus_tab = self._serve("focus", period, refresh)
        matches_focus_key = col("focus_key") == tab_name
        panels = {
            panel_name: panel_df.filter(matches_focus_key)
            for panel_name, panel_df in focus_tab.panels.items()
        }
        return TabResult(panels, focus_tab.reused)

    def _serve(self, tab_name: str, period: Period, refresh: bool) -> TabResult:
        tab_dir = files.join(self._folder, str(period), tab_name)
        index_path = files.join(tab_dir, "index.json")
        cache_hit = not refresh and files.exists(self._spark, index_path)
        if not cache_hit:
            index = self._compute(tab_name, period, tab_dir, refresh)
            files.write_text(self._spark, index_path, json.dumps(index))

        index = json.loads(files.read_text(self._spark, index_path))
        panels = {}
        for panel_name, schema in index["panels"].items():
            reader = self._spark.read.schema(StructType.fromJson(schema))
            panels[panel_name] = reader.parquet(
                files.join(tab_dir, index["run"], panel_name)
            )
        return TabResult(panels, cache_hit)

    def _compute(
        self, tab_name: str, period: Period, tab_dir: str, refresh: bool
    ) -> dict:
        log.info("computing the %s tab for %s", tab_name, period)
        run_id = files.unique_name("run")
        store = SeriesStore(
            self._spark, self._data_dir, self._store_dir, refresh=refresh
        )
        sources = _TabSources(
            read_events(self._spark, self._data_dir), self._rules, store
        )
        with scratch_scope(self._spark):
            panels = TAB_BUILDERS[tab_name](sources, period)
            for panel_name, panel_df in panels.items():
                overwrite_table(panel_df, files.join(tab_dir, run_id), panel_name)
        schemas = {
            panel_name: panel_df.schema.jsonValue()
            for panel_name, panel_df in panels.items()
        }
        return {"run": run_id, "panels": schemas}


@dataclass(frozen=True)
class _TabSources:
    all_events: DataFrame
    rules: Sequence[FocusRule]
    store: SeriesStore

    def events(self, period: Period) -> DataFrame:
        return self.all_events.filter(shard_in_period(period))


def _build_category_tab(sources: _TabSources, period: Period) -> Panels:
    weeks = period.whole_weeks()
    series = sources.store.weeks("category", categories.get_series_period(weeks))
    # Sessions are distinct per month of year, so the mix can't be summed from monthly aggregates.
    mix_period = Period.last_months(
        period.last + timedelta(days=1), categories.MIX_MONTHS
    )
    mix = sources.store.series(
        "seasonal_mix",
        [mix_period],
        "since",
        lambda events: categories.compute_seasonal_mix(events).withColumn(
            "since", lit(mix_period.first)
        ),
    )
    return {
        "series": cast_decimals_to_double(series),
        "summary": categories.summarize_weekly_series(series, "category", weeks),
        "mix": mix.drop("since"),
    }


def _build_subcategory_tab(sources: _TabSources, period: Period) -> Panels:
    weeks = period.whole_weeks()
    series = leaders_and_other(
        sources.store.weeks("subcategory", categories.get_series_period(weeks))
    )
    return {
        "series": cast_decimals_to_double(series),
        "summary": categories.summarize_weekly_series(series, "subcategory", weeks),
    }


def _build_focus_tab(sources: _TabSources, period: Period) -> Panels:
    """Build the panels for all focus groups. Each group's page filters them by ``focus_key``."""
    chart_period = Period.weeks_ending(period.whole_weeks().last, focus.SHOWN_WEEKS)
    yoy_period = Period(min(chart_period.first, period.first), period.last)
    daily_metrics = sources.store.focus_days(
        sources.rules, yoy_period.extended_back(focus.YEAR_DAYS)
    )
    comparison_events = sources.events(period.with_prior())
    sales = filter_to_focus_groups(
        item_facts(sources.events(period), PURCHASE), sources.rules
    )
    return {
        "summary": comparisons.compare_focus_groups(
            comparison_events, sources.rules, period
        ),
        "weeks": focus.weekly_view(daily_metrics, chart_period),
        "year_on_year": focus.year_on_year(daily_metrics, yoy_period),
        "breakdown": with_long_names(focus_breakdown_report(sales)),
    }


def _build_items_tab(sources: _TabSources, period: Period) -> Panels:
    facts = with_focus_key(
        build_named_item_facts(sources.events(period.with_prior())), sources.rules
    )
    return {"leaders": with_long_names(build_items_report(facts, period.first))}


def _build_channels_tab(sources: _TabSources, period: Period) -> Panels:
    return {
        "days": with_long_names(channels_report(sources.events(period))),
        "summary": comparisons.compare_channels(
            sources.events(period.with_prior()), period
        ),
    }


TAB_BUILDERS = {
    "category": _build_category_tab,
    "subcategory": _build_subcategory_tab,
    "focus": _build_focus_tab,
    "items": _build_items_tab,
    "channels": _build_channels_tab,
}


def _resolve_requested_period(
    spark: SparkSession, data_dir: str, request_id: int | None
) -> tuple[Period, bool]:
    requests = read_valid_requests(spark, data_dir)
    if request_id is not None:
        requests = requests.filter(col("request_id") == request_id)
    latest_request = requests.orderBy(desc("requested_on"), desc("request_id")).first()
    if latest_request is not None:
        return (
            Period(latest_request.period_from, latest_request.period_to),
            latest_request.force_refresh,
        )
    if request_id is not None:
        raise ValueError(f"there is no valid request {request_id}")
    return Period.last_weeks(RUN_DAY), False
