"""Tests for period arithmetic in Python and in Spark column expressions."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislestats.periods import Period
from aislestats.plans.dashboard.requests import period_windows
from tests import shop

periods = st.builds(
    lambda start, offset: Period(start, start + timedelta(days=offset)),
    st.dates(date(2000, 1, 1), date(2100, 1, 1)),
    st.integers(0, 400),
)


def test_last_weeks_from_midweek_date():
    week = Period.last_weeks(date(2026, 7, 14))
    assert str(week) == "2026-07-06..2026-07-12"
    assert str(week.prior()) == "2026-06-29..2026-07-05"


def test_last_weeks_excludes_current_week_on_sunday():
    assert Period.last_weeks(date(2026, 9, 13)).last == date(2026, 9, 6)
    assert Period.last_weeks(date(2026, 9, 14)).last == date(2026, 9, 13)


def test_last_months_are_full_months():
    assert str(Period.last_months(date(2024, 3, 1), 14)) == "2023-01-01..2024-02-29"


def test_parse_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period.parse("2026-09-02..2026-09-01")


@settings(database=None, deadline=None)
@given(periods)
def test_prior_period_is_adjacent_and_same_length(period):
    assert period.prior().length == period.length
    assert period.with_prior().days() == period.prior().days() + period.days()


@settings(database=None, deadline=None)
@given(periods)
def test_months_cover_period_without_overlap(period):
    months = period.months()
    assert [day for month in months for day in month.days()] == period.days()
    assert len(months) == len({(day.year, day.month) for day in period.days()})


@settings(database=None, deadline=None)
@given(periods)
def test_whole_weeks_returns_contained_weeks_or_last_complete_week(period):
    weeks = {Period.week_of(day) for day in period.days()}
    contained = [
        week
        for week in weeks
        if period.first <= week.first and week.last <= period.last
    ]
    aligned = period.whole_weeks()
    if contained:
        assert aligned.days() == sorted(
            day for week in contained for day in week.days()
        )
    else:
        assert aligned == Period.week_of(aligned.first)
        assert 0 <= (period.last - aligned.last).days < 7


def test_period_windows_match_python_across_weekdays_and_lengths(spark, tmp_path):
    starts = Period.parse("2024-02-26..2024-03-03").days()
    requested_periods = [
        Period(start, start + timedelta(days=offset))
        for start in starts
        for offset in range(16)
    ]
    requests = [
        shop.request(request_id, first=str(period.first), last=str(period.last))
        for request_id, period in enumerate(requested_periods)
    ]
    windows = period_windows(
        spark, shop.write_tables(tmp_path, period_requests=requests)
    ).collect()
    assert len(windows) == len(requested_periods)
    for row in windows:
        period = requested_periods[row.request_id]
        assert Period(row.prior_from, row.prior_to) == period.prior()
        assert Period(row.week_from, row.week_to) == period.whole_weeks()
        assert row.week_prior_from == period.whole_weeks().prior().first
