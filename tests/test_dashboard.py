"""Test dashboard caching, refreshes and incremental recomputation."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aislestats.periods import Period
from aislestats.plans.dashboard.categories import category_tab
from aislestats.plans.dashboard.requests import requested_period_totals
from aislestats.plans.dashboard.tabs import Dashboard, live_dashboard
from aislestats.storage.workspace import get_checkpoint_folder
from tests import shop
from tests.support import connect, collect_rows

LAST_WEEK = Period.parse("2026-09-07..2026-09-13")
SOFA = shop.item(subcategory="Sofas")


def test_tab_is_computed_on_first_use_and_cached_until_refresh(spark, tmp_path):
    data_dir = shop.write_tables(tmp_path, [shop.event("session_start")])

    def query_tab(**options):
        tab = Dashboard(spark, data_dir, str(tmp_path)).tab(
            "channels", LAST_WEEK, **options
        )
        return tab.reused, tab.panels["summary"].first().sessions

    assert query_tab() == (False, 1)
    assert [path.parent.name for path in tmp_path.rglob("index.json")] == ["channels"]
    shop.add_file(data_dir, "web_events", [shop.event("session_start", session=2)])
    assert query_tab() == (True, 1)
    assert query_tab(refresh=True) == (False, 2)
    assert query_tab() == (True, 2)


def test_focus_group_pages_share_one_computation(spark, odd_dir, tmp_path):
    dashboard = Dashboard(spark, odd_dir, str(tmp_path))
    for key, reused in (("sofas", False), ("garden", True)):
        page = dashboard.tab(key, LAST_WEEK)
        assert page.reused == reused
        assert all(
            set(collect_rows(panel, "focus_key")) == {(key,)}
            for panel in page.panels.values()
        )


def test_period_defaults_to_latest_valid_request(spark, odd_dir):
    row = live_dashboard(spark, odd_dir, tab="channels").first()
    assert (row.period_from, row.period_to) == (date(2026, 6, 15), date(2026, 9, 8))


def test_rejects_unknown_tabs_and_invalid_requests(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown tab"):
        live_dashboard(spark, odd_dir, tab="weather")
    with pytest.raises(ValueError, match="no valid request 5"):
        live_dashboard(spark, odd_dir, request_id=5)


def test_period_totals_are_cached_until_forced_refresh(spark, tmp_path):
    requests = [shop.request(1), shop.request(2, weeks=4)]
    data_dir = shop.write_tables(
        tmp_path, [shop.view("2026-09-07 10:00", SOFA)], period_requests=requests
    )

    def get_sessions_by_request():
        totals_df = requested_period_totals(spark, data_dir, output_dir=str(tmp_path))
        return dict(
            collect_rows(
                totals_df.filter("focus_key = 'sofas'"), "request_id", "sessions"
            )
        )

    assert get_sessions_by_request() == {1: 1, 2: 1}
    shop.add_file(
        data_dir, "web_events", [shop.view("2026-09-08 10:00", SOFA, session=2)]
    )
    assert get_sessions_by_request() == {1: 1, 2: 1}
    same_week_request = shop.request(
        3, first="2026-09-07", last="2026-09-13", force=True
    )
    shop.add_file(
        data_dir, "period_requests", [same_week_request, shop.request(4, weeks=13)]
    )
    assert get_sessions_by_request() == {1: 2, 2: 1, 3: 2, 4: 2}


def test_period_totals_support_all_time_date_range(spark, tmp_path):
    requests = [shop.request(1, first="1900-01-01", last="9999-12-31")]
    events = [shop.view("2026-09-07 10:00", SOFA)]
    data_dir = shop.write_tables(tmp_path, events, period_requests=requests)
    sofas_df = requested_period_totals(spark, data_dir).filter("focus_key = 'sofas'")
    assert collect_rows(sofas_df, "sessions", "sessions_prior") == [(1, 0)]


def test_category_tab_stores_exactly_65_weeks(spark, tmp_path):
    days = ["2025-06-08", "2025-06-09", "2026-08-30", "2026-08-31", "2026-09-07"]
    data_dir = shop.write_tables(tmp_path, [shop.view(f"{day} 10:00") for day in days])
    assert collect_rows(
        category_tab(spark, data_dir, output_dir=str(tmp_path)), "sessions"
    ) == [(2,)]
    series_df = spark.read.parquet(str(tmp_path / "category_series"))
    assert [str(week) for (week,) in collect_rows(series_df, "week")] == [
        "2025-06-09",
        "2026-08-24",
        "2026-08-31",
    ]


def test_prunes_partitions_between_requested_periods(spark, tmp_path):
    requests = [shop.request(1), shop.request(2, on="2023-09-13")]
    days = ["2023-09-04", "2025-01-01", "2026-09-07"]
    data_dir = shop.write_partitioned(
        tmp_path, [shop.view(f"{day} 10:00", SOFA) for day in days]
    )
    shop.add_file(data_dir, "period_requests", requests)
    (out_of_range_file,) = tmp_path.rglob("event_date=20250101/*")
    out_of_range_file.write_text("deliberately corrupted for this test")
    totals_df = requested_period_totals(spark, data_dir).filter("focus_key = 'sofas'")
    assert collect_rows(totals_df, "request_id", "sessions") == [(1, 1), (2, 1)]


def test_periods_share_cached_series_and_recompute_only_changed_weeks(spark, tmp_path):
    def get_weekly_sessions(period):
        panel = dashboard.tab("subcategory", Period.parse(period)).panels["series"]
        return [sessions for _, sessions in collect_rows(panel, "week", "sessions")]

    def get_stored_row_counts():
        return sorted(
            pq.read_table(run_dir).num_rows
            for run_dir in tmp_path.glob("series/*/run-*")
        )

    days = ["2026-01-05", "2026-05-04", "2026-09-07"]
    data_dir = shop.write_tables(tmp_path, [shop.view(f"{day} 10:00") for day in days])
    dashboard = Dashboard(spark, data_dir, str(tmp_path))
    assert (
        get_weekly_sessions("2026-09-07..2026-09-13")
        == get_weekly_sessions("2026-09-02..2026-09-15")
        == [1, 1, 1]
    )
    assert get_stored_row_counts() == [3]
    shop.add_file(data_dir, "web_events", [shop.view("2026-05-05 10:00", session=2)])
    assert get_weekly_sessions("2026-09-14..2026-09-20") == [
        1,
        2,
        1,
    ] and get_stored_row_counts() == [1, 3]


@pytest.mark.parametrize("job", [live_dashboard])
def test_refresh_cleans_up_checkpoint_files(spark, odd_dir, tmp_path, job):
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    job(spark, odd_dir, output_dir=str(tmp_path))
    assert set(checkpoint_dir.rglob("part-*")) <= files_before
