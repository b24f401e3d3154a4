"""Test funnels, attribution and product discovery against hand-calculated results."""

from __future__ import annotations

import pytest

from aislestats.plans.journeys.attribution import channel_attribution
from aislestats.plans.journeys.conversion import category_funnel, view_to_purchase_lag
from aislestats.plans.journeys.discovery import (
    landing_category_conversion,
    list_click_through,
    search_term_performance,
)
from aislestats.plans.journeys.visitors import inactivity_sessions, repeat_purchases
from tests import shop
from tests.shop import event, item, to_epoch_micros, purchase, view
from tests.support import collect_rows


def at(minute: int) -> str:
    return f"2026-09-07 {10 + minute // 60}:{minute % 60:02}"


def test_funnel_stops_at_first_missing_or_out_of_order_step(run):
    event_names = {
        "v": "view_item",
        "a": "add_to_cart",
        "c": "begin_checkout",
        "p": "purchase",
    }
    journeys = ["vacp", "pcvacpc", "vapc", "vcap", "avcp", "acp"]
    events = [
        event(event_names[step], at(minute), item(), session=session)
        for session, journey in enumerate(journeys)
        for minute, step in enumerate(journey)
    ]
    assert collect_rows(run(category_funnel, events)) == [
        ("2026-09", "SLEEP", 5, 4, 3, 2)
    ]


def test_lookback_window_bounds_are_inclusive(run):
    timestamps = ["2026-08-08 09:59:59.999999", "2026-08-08 10:00", at(0), at(0), at(1)]
    events = [*map(view, timestamps), purchase(at(0), item(), item("Lamp"))]
    lags = collect_rows(
        run(view_to_purchase_lag, events), "item_name", "views", "since_first_us"
    )
    assert lags == [
        ("Lamp", 0, None),
        ("Oak Bed", 2, to_epoch_micros(at(0)) - to_epoch_micros(timestamps[1])),
    ]


def test_each_attribution_model_allocates_full_order_value(run):
    channels = ["Email", "Paid", "Email", "Direct"]
    events = [
        *[
            event("session_start", at(minute), channel=channel)
            for minute, channel in enumerate(channels)
        ],
        purchase(at(10), total=100.0),
        purchase(at(20), total=100.0),
        purchase(at(10), total=7.0, visitor="untouched"),
    ]
    assert collect_rows(run(channel_attribution, events)) == [
        ("Direct", 1, 0.0, 100.0, 25.0),
        ("Email", 1, 100.0, 0.0, 50.0),
        ("Paid", 1, 0.0, 0.0, 25.0),
        ("Unassigned", 1, 7.0, 7.0, 7.0),
    ]


def test_inactivity_gap_of_exactly_thirty_minutes_does_not_split_session(run):
    events = [
        view(at(0)),
        view(at(30), session=2),
        view(at(60), session=None),
        purchase(at(91)),
    ]
    sessions_df = run(inactivity_sessions, events).drop(
        "user_pseudo_id", "started_us", "ended_us"
    )
    assert collect_rows(sessions_df) == [(1, 3, 2, 1, False), (2, 1, 1, 0, True)]


def test_repeat_purchases_exclude_duplicate_orders(run):
    events = [
        purchase("2026-08-28 10:00", total=10.0),
        purchase("2026-09-01 10:00", total=10.0),
        purchase("2026-09-07 22:00", order="T2", total=5.0),
        purchase("2026-09-07 22:00", order="T3", total=1.0, visitor="newcomer"),
    ]
    assert collect_rows(run(repeat_purchases, events)) == [
        ("2026-08", 1, 0, 10.0, 0.0, None),
        ("2026-09", 2, 1, 6.0, 5.0, pytest.approx(10.5)),
    ]


def test_search_attribution_counts_only_subsequent_events(run):
    def make_search_event(term, minute, **fields):
        search_event = event("search", at(minute), **fields)
        search_event["event_params"].append(
            {"key": "search_term", "value": {"string_value": term}}
        )
        return search_event

    events = [
        *[
            make_search_event("Bed ", 0),
            make_search_event("bed", 1),
            view(at(2)),
            make_search_event("lamp", 3),
            purchase(at(4)),
        ],
        make_search_event("BED", 0, session=None),
        make_search_event("bed", 0, session=2),
    ]
    assert collect_rows(run(search_term_performance, events)) == [
        ("bed", 4, 2, 1, 1, 0.5),
        ("lamp", 1, 1, 0, 1, 1.0),
    ]


def test_click_through_ignores_views_before_list_impression(run):
    impression = event("view_item_list", at(5), item("Bed"), item("Cot"))
    events = [
        impression,
        impression,
        view(at(0), item("Bed")),
        view(at(5), item("Cot")),
    ]
    assert collect_rows(run(list_click_through, events)) == [
        ("SLEEP", 1, 1, 0, 0.0),
        ("SLEEP", 2, 1, 1, 1.0),
    ]


def test_session_is_attributed_to_landing_category(run):
    returning_view = view(at(0), session=3)
    returning_view["event_params"].append(shop.int_param("ga_session_number", 2))
    events = [
        *[view(at(0)), view(at(1), item(category="GARDEN"))],
        view(at(0), session=2),
        *[returning_view, purchase(at(9), session=3)],
    ]
    assert collect_rows(run(landing_category_conversion, events)) == [
        ("SLEEP", "(not set)", "returning", 1, 0, 1, 1.0),
        ("SLEEP", "(not set)", "unknown", 2, 1, 0, 0.0),
    ]
