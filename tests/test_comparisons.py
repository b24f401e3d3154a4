"""Test dashboard time series and period comparisons on small inputs with hand-computed results."""

from __future__ import annotations

from datetime import date

from aislestats.periods import Period
from aislestats.plans.dashboard import categories
from tests import shop
from tests.shop import event, item, purchase, view
from tests.support import collect_rows

NOW = "2026-09-07 10:00"


def test_monthly_mix_aggregates_same_month_across_two_years(run):
    events = [view("2024-09-01 10:00"), view("2025-09-30 10:00"), view(NOW, session=2)]
    events += [
        view("2025-09-02 10:00", item(category=" "), session=session_id)
        for session_id in range(3)
    ]
    events += [view("2026-08-31 10:00", session=None), view("2024-08-31 10:00")]
    assert collect_rows(run(categories.monthly_mix, events)) == [
        (8, "SLEEP", 0, None),
        (9, "(not set)", 3, 0.75),
        (9, "SLEEP", 1, 0.25),
    ]


def test_weekly_category_series_spans_65_weeks(run):
    events = [
        view(f"{day} 10:00") for day in ("2025-06-15", "2025-06-16", "2026-09-14")
    ]
    events.append(purchase("2026-09-13 10:00", item(revenue=2.5, quantity=3)))
    assert collect_rows(run(categories.weekly_category_65w, events)) == [
        (date(2025, 6, 16), "SLEEP", 1, 1, 0, 0, 0.0),
        (date(2026, 9, 7), "SLEEP", 0, 0, 1, 3, 2.5),
    ]


def test_subcategory_tab_keeps_top_40_and_groups_rest_as_other(run):
    current_purchase = purchase(
        NOW, *[item(subcategory=f"S{n}", revenue=float(n)) for n in range(1, 43)]
    )
    previous_purchase = purchase(
        "2026-08-31 10:00", item(subcategory="S1", revenue=0.5)
    )
    result_df = run(
        categories.subcategory_tab,
        [current_purchase, previous_purchase],
        period=Period.week_of(date(2026, 9, 7)),
    )
    assert len(collect_rows(result_df)) == 41 and collect_rows(result_df)[0] == (
        "Other",
        0,
        2,
        3.0,
        0,
        1,
        0.5,
        None,
        5.0,
    )


def test_intraday_events_are_ignored_for_dates_with_daily_data(spark, tmp_path):
    daily_events = [view(NOW), event("page_view", "2026-09-08 10:00")]
    purchase_event = purchase("2026-09-16 10:00", item(revenue=3.0))
    intraday_events = [
        shop.live_event(record)
        for record in (
            view(NOW, session=2),
            view("2026-09-08 10:00"),
            purchase_event,
            purchase_event,
        )
    ]
    data_dir = shop.write_tables(
        tmp_path, daily_events, intraday_events=intraday_events
    )
    assert collect_rows(categories.live_category_days(spark, data_dir)) == [
        (date(2026, 9, 7), "SLEEP", "daily", 1, 0, 0.0),
        (date(2026, 9, 16), "SLEEP", "intraday", 0, 1, 6.0),
    ]
