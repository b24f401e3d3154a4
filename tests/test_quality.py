"""Test that each data quality check detects an injected defect."""

from __future__ import annotations

from datetime import date, timedelta

from aislestats.plans.quality.completeness import feed_latency, shard_calendar_gaps
from aislestats.plans.quality.events import event_quality_audit
from aislestats.plans.quality.labels import category_moves
from aislestats.plans.quality.revenue import duplicate_purchases
from tests import shop
from tests.shop import event, item, purchase, view
from tests.support import collect_rows


def test_duplicate_detection_distinguishes_null_from_empty(run):
    distinct_events = [
        view(items=None),
        view(items=[]),
        view(device={"category": None}),
        view(user_id="", device=None),
        view(device={"category": ""}),
        view(),
    ]
    audit_df = run(event_quality_audit, [*distinct_events, distinct_events[0]])
    assert collect_rows(audit_df, "events", "repeats", "no_items") == [(7, 1, 3)]


def test_detects_leading_and_trailing_calendar_gaps(run):
    events = [view("2026-09-01 10:00"), event("session_start", "2026-09-04 10:00")]
    assert collect_rows(run(shard_calendar_gaps, events).drop("gap_to")) == [
        ("purchase", date(2026, 9, 1), 4, 2),
        ("session_start", date(2026, 9, 1), 3, 2),
        ("view_item", date(2026, 9, 2), 3, 2),
    ]


def test_duplicates_after_earliest_purchase_count_as_overstated_revenue(run):
    duplicates = [
        purchase(total=5.0),
        purchase(total=6.0),
        purchase("2026-09-09 10:00", total=9.0),
    ]
    actual_df = run(
        duplicate_purchases, [*duplicates, purchase(order=""), purchase(order="")]
    )
    assert collect_rows(
        actual_df, "sends", "days", "reported", "kept", "overstated"
    ) == [(3, 2, 20, 6, 14)]


def test_category_moves_detects_renamed_category(run):
    labels_by_week = [
        *[("LIGHTS", "Lights", "LIGHTING", "Lighting")] * 3,
        ("LIGHTS", "LIGHTS", None, None),
        *[("BEDS", "BEDS", "Beds", "Beds")] * 3,
        *[("RUGS", "RUGS", "RUGS", "88012")] * 3,
        ("COTS", "COTS", "BEDS", "BEDS"),
    ]
    events = [
        view(f"2026-08-{day} 10:00", item(item_id=f"K{i}", category=category))
        for i, labels in enumerate(labels_by_week)
        for day, category in zip((10, 17, 24, 31), labels)
    ]
    assert collect_rows(run(category_moves, events)) == [
        ("lights", "lighting", 3, date(2026, 8, 31), 0.75)
    ]


def test_category_rename_in_sample_data_ranks_first(spark, large_dir):
    assert category_moves(spark, large_dir).first()[:2] == ("lights", "lighting")


def test_latency_bucket_upper_bounds_are_inclusive(spark, tmp_path):
    delay_seconds = [-1, 0, 60, 61, 3_600, 86_400, 86_401]
    events = [
        shop.live_event(view(), timedelta(seconds=delay)) for delay in delay_seconds
    ]
    latency_df = feed_latency(
        spark, shop.write_tables(tmp_path, intraday_events=events)
    )
    assert collect_rows(latency_df) == [("20260907", 7, 1, 2, 2, 1, 1, 86_401_000_000)]
