"""Test that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from aislestats.plans.estimates import frequencies, reach
from tests import shop
from tests.support import run_sql, collect_rows


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_weekly_reach(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT week, subcategory, count(*), count(DISTINCT session_key),
               count(DISTINCT user_pseudo_id), count(DISTINCT item.item_name)
           FROM item_views GROUP BY ALL""",
    )
    row_pairs = list(
        zip(
            collect_rows(reach.approx_weekly_reach(spark, data_dir)),
            sorted(exact_rows),
            strict=True,
        )
    )
    assert all(estimate[:3] == exact[:3] for estimate, exact in row_pairs)
    for column in (3, 4, 5):
        counts = [(estimate[column], exact[column]) for estimate, exact in row_pairs]
        assert all(
            is_within_tolerance(estimate, exact, 0.15, 3) and (exact or not estimate)
            for estimate, exact in counts
        )
        assert sum(
            is_within_tolerance(estimate, exact, 0.05, 2) for estimate, exact in counts
        ) >= 0.95 * len(counts)


def test_period_reach(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT request_id, category, count(*), count(DISTINCT session_key),
               count(DISTINCT user_pseudo_id)
           FROM requests JOIN item_views ON day BETWEEN period_from AND period_to GROUP BY ALL""",
    )
    estimates_df = reach.approx_period_reach(spark, data_dir)
    assert not any("web_events" in path for path in estimates_df.inputFiles())
    for estimate, exact in zip(
        collect_rows(estimates_df), sorted(exact_rows), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert is_within_tolerance(
            estimate[3], exact[3], 0.05, 2
        ) and is_within_tolerance(estimate[4], exact[4], 0.05, 2)


def test_period_reach_includes_late_arriving_shards_for_past_months(spark, tmp_path):
    def append_and_count_sessions(session, **options):
        days = ["2026-08-20", "2026-09-07"]
        views = [
            shop.view(f"{day} 10:00", visitor=day, session=session) for day in days
        ]
        shop.add_file(data_dir, "web_events", views)
        reach_df = reach.approx_period_reach(
            spark, data_dir, output_dir=str(tmp_path), **options
        )
        return reach_df.first().sessions

    data_dir = shop.write_tables(tmp_path, period_requests=[shop.request(1, weeks=4)])
    assert [
        append_and_count_sessions(1),
        append_and_count_sessions(2),
        append_and_count_sessions(3, refresh=True),
    ] == [2, 4, 6]


def test_period_reach_reuses_unchanged_months_and_excludes_deleted_shards(
    spark, tmp_path
):
    def count_entries():
        return (
            reach.approx_period_reach(spark, data_dir, output_dir=str(tmp_path))
            .first()
            .entries
        )

    requests = [shop.request(1, weeks=4)]
    data_dir = shop.write_tables(tmp_path, [shop.view()], period_requests=requests)
    (september_file,) = tmp_path.glob("tables/web_events.parquet/*")
    assert count_entries() == 1
    sketch_files = set(tmp_path.glob("daily_reach/*/part-*"))
    shop.add_file(data_dir, "web_events", [shop.view("2026-08-31 10:00")] * 50)
    assert count_entries() == 51 and sketch_files < set(
        tmp_path.glob("daily_reach/*/part-*")
    )
    september_file.unlink()
    assert count_entries() == 50


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for category, visitor in run_sql(
        data_dir, "SELECT DISTINCT category, user_pseudo_id FROM item_views"
    ):
        if visitor is not None:
            audiences[category].add(visitor)
    actual = collect_rows(reach.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for category_a, category_b, approx_union, approx_intersection in actual:
        exact_union = len(audiences[category_a] | audiences[category_b])
        assert 0 <= approx_intersection <= approx_union and is_within_tolerance(
            approx_union, exact_union, 0.05, 2
        )
        assert abs(
            approx_intersection - len(audiences[category_a] & audiences[category_b])
        ) <= max(0.05 * exact_union, 2)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, tmp_path):
    views = [
        shop.view(
            "2026-09-07 10:00", shop.item(category=category), visitor=f"v{visitor_id}"
        )
        for category, visitor_ids in (
            ("A", range(60_000)),
            ("B", range(40_000, 100_000)),
        )
        for visitor_id in visitor_ids
    ]
    data_dir = shop.write_tables(tmp_path, views, period_requests=[shop.request(1)])
    overlap = reach.approx_audience_overlap(spark, data_dir).first()
    assert abs(overlap.visitors_either - 100_000) <= 5_000
    assert abs(overlap.visitors_both - 20_000) <= 5_000
    assert is_within_tolerance(
        reach.approx_weekly_reach(spark, data_dir).first().visitors, 100_000, 0.05, 2
    )
    assert is_within_tolerance(
        reach.approx_period_reach(spark, data_dir).first().sessions, 60_000, 0.05, 2
    )


def test_top_items(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT category, item_name, count(*), sum(count(*)) OVER (PARTITION BY category)
           FROM item_views WHERE item_name IS NOT NULL GROUP BY category, item_name""",
    )
    top_items = {
        row[:2]: row[2:]
        for row in collect_rows(frequencies.approx_top_items(spark, data_dir))
    }
    for category, name, views, category_views in exact_rows:
        if estimate := top_items.pop((category, name), None):
            assert estimate[1] == category_views and views >= 0.01 * category_views
            assert abs(estimate[0] - views) <= 0.005 * category_views
        else:
            assert views < 0.02 * category_views
    assert not top_items


def test_item_attributes(spark, data_dir):
    entries_by_item = defaultdict(list)
    for name, *attributes in run_sql(
        data_dir,
        """SELECT item_name, item.item_id, category, subcategory, brand, focus_key
           FROM entries WHERE item_name IS NOT NULL""",
    ):
        entries_by_item[name].append(attributes)
    actual = collect_rows(frequencies.approx_item_attributes(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (name, len(entries)) for name, entries in entries_by_item.items()
    )
    for name, count, *modes in actual:
        for mode, values in zip(modes, zip(*entries_by_item[name]), strict=True):
            value_counts = Counter(values)
            assert (
                value_counts[mode] > 0
                and max(value_counts.values()) - value_counts[mode] <= 0.02 * count
            )


def test_item_attributes_return_observed_id_when_all_ids_are_distinct(spark, tmp_path):
    ids = [f"K{i}" for i in range(1_000)]
    views = [
        shop.view("2026-09-07 10:00", shop.item(item_id=item_id)) for item_id in ids
    ]
    data_dir = shop.write_tables(tmp_path, views)
    assert frequencies.approx_item_attributes(spark, data_dir).first().id in ids


def test_order_value_quantiles(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT month, channel, list_sort(list(ecommerce.purchase_revenue)) FROM hits
           WHERE event_name = 'purchase' AND ecommerce.purchase_revenue IS NOT NULL GROUP BY ALL""",
    )
    actual = collect_rows(frequencies.approx_order_value_quantiles(spark, data_dir))
    for row, (month, channel, values) in zip(actual, sorted(exact_rows), strict=True):
        count = len(values)
        assert row[:5] == (month, channel, count, values[0], values[-1])
        for value, quantile in zip(row[5:], (0.5, 0.9, 0.99), strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )
