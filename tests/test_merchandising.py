"""Test merchandising metrics against hand-calculated results."""

from __future__ import annotations

from datetime import date
from aislestats.plans.merchandising.items import item_revenue_classes
from aislestats.plans.merchandising.pricing import (
    category_gross_to_net,
    item_price_changes,
)
from tests.shop import item, purchase, view
from tests.support import collect_rows

NOW = "2026-09-07 10:00"
BEFORE = "2026-08-10 10:00"


def test_revenue_class_changes_when_preceding_cumulative_share_reaches_threshold(run):
    revenues = {"Bed": 80.0, "Cot": 15.0, "Lamp": 5.0, "Refunded": -3.0}
    purchase_event = purchase(
        NOW, *[item(name, revenue=revenue) for name, revenue in revenues.items()]
    )
    classes = collect_rows(
        run(item_revenue_classes, [purchase_event]),
        "rank",
        "cumulative_share",
        "revenue_class",
    )
    assert classes == [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C")]


def test_price_changes_ignore_outlier_price(run):
    prices = {
        BEFORE: [10.0],
        "2026-08-17 10:00": [10.0, 10.0, 1.0],
        NOW: [8.0, None, None],
    }
    events = [
        view(timestamp, item(price=price))
        for timestamp in prices
        for price in prices[timestamp]
    ]
    assert collect_rows(run(item_price_changes, events)) == [
        ("Oak Bed", date(2026, 9, 7), 8.0, 1, 0, date(2026, 8, 17), 10.0, 3, 0)
    ]


def test_gross_to_net_separates_refunds_from_discounts(run):
    purchase_event = purchase(
        NOW,
        item(price=10.0, quantity=3, revenue=20.0),
        item(price=10.0, quantity=-1, revenue=-10.0),
        item(revenue=5.0),
    )
    assert collect_rows(run(category_gross_to_net, [purchase_event])) == [
        ("2026-09", "SLEEP", 25.0, 10.0, 15.0, 10.0, 4, 1, 0.25)
    ]
