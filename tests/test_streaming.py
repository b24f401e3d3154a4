"""Test that streaming jobs match batch results regardless of event order, batching or restarts."""

from __future__ import annotations

import random
import time
from datetime import timedelta

import pytest

from aislestats.catalog import JOBS
from tests import shop
from tests.shop import event, item, live_event, to_epoch_micros, purchase, view
from tests.support import collect_rows


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that adds a file to the live feed and runs a job until it catches up."""
    data_dir = shop.write_tables(tmp_path)

    def append_and_run(job_name, *hits):
        shop.add_file(
            data_dir, "intraday_events", [live_event(hit) | hit for hit in hits]
        )
        return JOBS[job_name](spark, data_dir, output_dir=str(tmp_path))

    return append_and_run


def test_late_event_merges_two_visits_across_midnight(spark, feed, tmp_path):
    assert (
        feed(
            "stream_visits", view("2026-09-07 23:40"), view("2026-09-08 00:40")
        ).count()
        == 2
    )
    merged_df = feed("stream_visits", view("2026-09-08 00:10"))
    assert collect_rows(merged_df, "started_us", "events") == [
        (to_epoch_micros("2026-09-07 23:40"), 3)
    ]
    assert spark.read.parquet(str(tmp_path / "visits_stream/visits")).count() == 1


def test_cart_expires_by_event_time_and_is_retracted_by_late_purchase(feed):
    job_name = "stream_abandoned_carts"
    cart_event = event("add_to_cart", "2026-09-07 10:00", item())
    assert collect_rows(feed(job_name, cart_event, view("2026-09-07 11:00"))) == []
    post_timeout_event = event("page_view", "2026-09-07 11:00:00.000001", visitor=None)
    assert collect_rows(
        feed(job_name, post_timeout_event), "items", "reached_checkout"
    ) == [(1, False)]
    assert collect_rows(feed(job_name, purchase("2026-09-07 11:00"))) == []


def test_views_match_earliest_purchase_when_events_arrive_out_of_order(feed):
    job_name = "stream_view_conversions"
    assert collect_rows(feed(job_name, purchase("2026-09-07 11:00", item()))) == []
    matches_df = feed(job_name, view("2026-09-07 10:00"), view("2026-09-07 09:59"))
    assert collect_rows(matches_df, "purchased_us") == [
        (to_epoch_micros("2026-09-07 11:00"),)
    ]
    matches_df = feed(job_name, purchase("2026-09-07 10:00", item()))
    assert (
        collect_rows(matches_df, "purchased_us")
        == [(to_epoch_micros("2026-09-07 10:00"),)] * 2
    )


def test_deduplication_keeps_earliest_purchase_even_if_it_arrives_last(feed):
    feed("stream_unique_purchases", purchase("2026-09-09 10:00", total=5.0))
    deduplicated_df = feed(
        "stream_unique_purchases", purchase("2026-09-07 10:00", total=4.0)
    )
    assert collect_rows(deduplicated_df, "event_date", "revenue", "sends") == [
        ("20260907", 4.0, 2)
    ]


def test_late_rows_are_written_to_side_output(spark, feed, tmp_path):
    sofa_view = view("2026-09-07 10:30", item(subcategory="Sofas"))
    delays = [timedelta(hours=2), timedelta(hours=2, microseconds=1)]
    hourly_df = feed(
        "stream_focus_hourly", *[live_event(sofa_view, delay) for delay in delays]
    )
    assert collect_rows(hourly_df, "hour_us", "views", "late_entries") == [
        (to_epoch_micros("2026-09-07 10:00"), 1, 1)
    ]
    assert (
        spark.read.parquet(str(tmp_path / "focus_hourly_stream/late_rows")).count() == 1
    )


def test_trending_items_count_each_view_in_six_sliding_windows(feed):
    feed("stream_trending_items", view("2026-09-07 10:59", item("B"), item("A")))
    ranked_df = feed(
        "stream_trending_items", view("2026-09-07 15:00", item("B"), session=2)
    )
    window_starts = {
        hour: to_epoch_micros(f"2026-09-07 {hour:02}:00") for hour in range(5, 16)
    }
    assert collect_rows(
        ranked_df.filter("rank = 1"), "window_us", "item_name", "sessions"
    ) == [
        *[(window_starts[hour], "A", 1) for hour in range(5, 10)],
        (window_starts[10], "B", 2),
        *[(window_starts[hour], "B", 1) for hour in range(11, 16)],
    ]
