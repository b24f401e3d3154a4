"""Test the ingestion, label and revenue audits on small inputs with hand-computed results."""

from __future__ import annotations

from datetime import date
from aislestats.plans.ingest.schema_drift import export_schema_drift
from aislestats.plans.quality.completeness import intraday_reconcile
from aislestats.plans.quality.events import event_param_profile, heavy_visitors
from aislestats.plans.quality.labels import focus_rule_coverage, label_variants
from aislestats.plans.quality.revenue import revenue_reconciliation
from tests import shop
from tests.shop import event, item, purchase, view
from tests.support import collect_rows

NOW = "2026-09-07 10:00"
TODAY = date(2026, 9, 7)


def test_schema_drift_counts_key_once_per_line_even_if_value_is_null(spark, tmp_path):
    lines = [
        *shop.export_file(
            "20260901", 1, [{"items": [{"price": None}, {"price": 1}]}, "[]"]
        ),
        *shop.export_file("20260902", 1, [{"items": None, "ecommerce": {"Tax": 1}}])
        * 2,
    ]
    assert collect_rows(
        export_schema_drift(spark, shop.write_tables(tmp_path, export_lines=lines))
    ) == [
        ("ecommerce", "Tax", 1, 0, "20260902", "20260902", False),
        ("event", "ecommerce", 1, 0, "20260902", "20260902", True),
        ("event", "items", 2, 1, "20260901", "20260902", True),
        ("items", "price", 1, 1, "20260901", "20260901", True),
    ]


def test_intraday_reconcile_matches_duplicates_one_to_one(spark, tmp_path):
    anonymous_view = view(visitor=None)
    daily_events = (
        [anonymous_view] * 3 + [view(visitor="missed")] * 2 + [view("2026-09-01 10:00")]
    )
    intraday_events = [
        shop.live_event(record)
        for record in (anonymous_view, view(visitor="new"), view("2026-09-16 10:00"))
    ]
    data_dir = shop.write_tables(
        tmp_path, daily_events, intraday_events=intraday_events
    )
    assert collect_rows(intraday_reconcile(spark, data_dir)) == [
        ("20260907", "view_item", 1, 4, 1, 1)
    ]


def test_event_params_are_counted_by_row_and_by_entry(run):
    blank_param = {"key": "id", "value": {"string_value": ""}}
    param_lists = [
        [shop.int_param("id", 1), blank_param],
        [shop.int_param("id", 1)],
        [{"key": None}],
        None,
    ]
    assert collect_rows(
        run(event_param_profile, [view(event_params=params) for params in param_lists])
    ) == [
        ("view_item", None, 1, 0, 0, 0, 0, 0, 0, 0.25),
        ("view_item", "id", 2, 1, 2, 1, 0, 1, 1, 0.5),
    ]


def test_totals_and_item_sums_are_compared_in_cents(run):
    totals = [12.0, 9.0, 10.004]
    events = [
        purchase(NOW, item(revenue=4.0), item(revenue=6.0), total=total)
        for total in totals
    ]
    result_df = run(revenue_reconciliation, [*events, purchase(total=2.5)])
    assert collect_rows(result_df) == [(TODAY, 4, 33.5, 30.0, 3.5, 1, 2.5, 1, 1)]


def test_label_variant_grouping_ignores_case_but_not_accents(run):
    items = [
        item(category=name) for name in ("Décor", " Décor", "Décor", "DÉCOR", "Decor")
    ]
    assert collect_rows(run(label_variants, [view(NOW, *items)])) == [
        ("item_category", "DÉCOR", 1, 0, "Décor", 0.25),
        ("item_category", "Décor", 3, 1, "Décor", 0.75),
    ]


def test_first_matching_focus_rule_takes_precedence(run):
    purchase_event = purchase(
        NOW, item("A", "GARDEN", "Sofas", 5.0), item("B", "LOUNGE", "Sofas", 2.0)
    )
    assert collect_rows(
        run(focus_rule_coverage, [purchase_event, view(NOW, item(" "))])
    ) == [
        ("(none)", 1, 1, 0, 0.0, 0.0),
        ("garden", 1, 1, 1, 5.0, 0.0),
        ("lamps", 0, 0, 0, 0.0, 0.0),
        ("sofas", 2, 1, 1, 2.0, 5.0),
        ("unused", 0, 0, 0, 0.0, 0.0),
    ]


def test_heavy_visitor_share_denominator_includes_null_visitors(run):
    heavy_visitor_events = [
        view(),
        purchase(),
        purchase(),
        view("2026-09-08 10:00", session=2),
    ]
    events = [
        *heavy_visitor_events,
        view(visitor="b"),
        view(visitor="a", session=None),
        *[view(visitor=None)] * 2,
    ]
    assert collect_rows(run(heavy_visitors, events)) == [
        ("a", 2, 1, 0.125, 0, 1, 1, 1, 0),
        ("b", 3, 1, 0.125, 1, 1, 1, 1, 0),
        ("v1", 1, 4, 0.5, 2, 2, 3, 2, 1),
    ]
