"""Test item, basket and session analyses against hand-calculated results."""

from __future__ import annotations

from datetime import date

from aislestats.plans.journeys.discovery import landing_category_conversion
from aislestats.plans.journeys.visitors import cohort_retention
from aislestats.plans.merchandising import affinities
from aislestats.plans.merchandising.items import item_movers, viewed_not_bought
from aislestats.plans.merchandising.pricing import item_price_changes
from aislestats.plans.warehouse.base_tables import session_table
from aislestats.plans.warehouse.item_dimension import item_attribute_modes
from tests.shop import event, int_param, item, to_epoch_micros, purchase, view
from tests.support import collect_rows

NOW = "2026-09-07 10:00"
BEFORE = "2026-08-10 10:00"


def test_confidence_and_lift_exclude_empty_baskets(run):
    baskets = {"1": "AB", "2": "ABB", "3": "A", "4": "AC", "5": "C", "6": " ", "": "AB"}
    events = [
        purchase(NOW, *map(item, names), order=order)
        for order, names in baskets.items()
    ]
    assert collect_rows(run(affinities.bought_together, events)) == [
        ("A", "B", 2, 4, 2, 0.5, 1.25)
    ]


def test_also_viewed_uses_cosine_similarity(run):
    session_items = ["AB", "AB", "AC", *"AAAAA"]
    events = [
        view(NOW, *map(item, names), session=session_id)
        for session_id, names in enumerate(session_items)
    ]
    similarity_df = run(affinities.also_viewed, events)
    assert collect_rows(similarity_df) == [("A", 1, "B", 2, 0.5), ("B", 1, "A", 2, 0.5)]


def test_frequent_subcategory_sets_require_min_support_of_three_baskets(run):
    baskets = ["ABC", "abc", "AB", "AC", " "]
    events = [
        purchase(
            NOW, *[item(subcategory=label) for label in labels], order=str(order_id)
        )
        for order_id, labels in enumerate(baskets)
    ]
    itemsets_df = run(affinities.frequent_subcategory_sets, events)
    assert collect_rows(itemsets_df) == [("a|b", 2, 3, 0.75), ("a|c", 2, 3, 0.75)]


def test_movers_are_ranked_in_each_direction(run):
    events = [view(NOW, *map(item, "ABS")), view(NOW, item("B"), session=2)]
    assert collect_rows(
        run(item_movers, [*events, view(BEFORE, *map(item, "DS"))])
    ) == [
        ("SLEEP", "down", 1, "D", 0, 1, -1),
        ("SLEEP", "up", 1, "B", 2, 0, 2),
        ("SLEEP", "up", 2, "A", 1, 0, 1),
    ]


def test_viewed_not_bought_excludes_purchased_items_only_within_period(run):
    events = [view(NOW, *map(item, "ABC" if n else "AB"), session=n) for n in range(3)]
    events += [
        purchase(f"2026-{day} 10:00", item("A")) for day in ("01-05", "06-14", "09-14")
    ]
    events += [
        purchase(NOW, item("B", quantity=0)),
        event("add_to_cart", NOW, item("A")),
    ]
    assert collect_rows(run(viewed_not_bought, events)) == [
        ("A", 3, 1, date(2026, 6, 14))
    ]


def test_attribute_mode_allows_null_but_prefers_non_null_on_tie(run):
    entries = [
        item(item_id="K2", item_brand="Nordic"),
        item(item_id="K2"),
        item(),
        item(),
    ]
    assert collect_rows(
        run(item_attribute_modes, [view(NOW, *entries)]).drop("item_name")
    ) == [
        ("brand", None, 3, 4, 2),
        ("category", "SLEEP", 4, 4, 1),
        ("focus", None, 4, 4, 1),
        ("id", "K2", 2, 4, 2),
        ("subcategory", "Beds", 4, 4, 1),
    ]


def test_price_changes_exclude_unnamed_items(run):
    events = [
        view(timestamp, item("(not set)", price=price))
        for timestamp, price in ((BEFORE, 1.0), (NOW, 2.0))
    ]
    assert collect_rows(run(item_price_changes, events)) == []


def test_session_keeps_first_date_and_channel_across_midnight(run):
    start_time = "2026-09-07 23:50"
    end_time = "2026-09-08 00:10"
    events = [
        view(start_time, item("A"), item(" A "), item(" "), channel="Paid"),
        event("session_start", start_time, channel="Email"),
        *[purchase(end_time, item("B"), total=2.0, channel="Direct")] * 2,
        view(session=None),
    ]
    assert collect_rows(run(session_table, events)) == [
        (
            "v1",
            1,
            date(2026, 9, 7),
            to_epoch_micros(start_time),
            to_epoch_micros(end_time),
            "Email",
            4,
            1,
            1,
            4.0,
        )
    ]


def test_cohort_is_assigned_by_first_item_view(run):
    events = [view("2026-07-31 10:00", visitor=visitor) for visitor in "ab"]
    events += [purchase("2026-06-01 10:00", visitor="a"), purchase(NOW, visitor="a")]
    events += [purchase(NOW, visitor="never viewed")]
    assert collect_rows(run(cohort_retention, events)) == [
        ("2026-07", "SLEEP", 0, 2, 0, 1.0),
        ("2026-07", "SLEEP", 2, 1, 1, 0.5),
    ]


def test_visitor_kind_is_unknown_without_session_number(run):
    events = [
        view(
            event_params=[
                int_param("ga_session_id", session_id),
                int_param("ga_session_number", session_number),
            ]
        )
        for session_id, session_number in enumerate([None, None, 1, 2])
    ]
    actual = collect_rows(
        run(landing_category_conversion, events), "visitor_kind", "sessions"
    )
    assert actual == [("new", 1), ("returning", 1), ("unknown", 2)]
