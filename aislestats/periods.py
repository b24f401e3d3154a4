"""Date ranges and the calendar alignment rules used by the reports."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta


def get_week_start(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


def shard_name(day: date) -> str:
    """Format ``day`` as ``yyyyMMdd``, the format used by ``event_date``."""
    return day.isoformat().replace("-", "")


def _month_start(day: date, month_offset: int = 0) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"period starts on {self.first}, after its end on {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a date range such as ``2026-08-01..2026-08-31``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def weeks_ending(cls, last: date, weeks: int) -> Period:
        """Return the period of ``weeks`` weeks that ends on ``last``."""
        return cls(last - timedelta(days=7 * weeks - 1), last)

    @classmethod
    def week_of(cls, day: date) -> Period:
        """Return the Monday-to-Sunday week that contains ``day``."""
        return cls.weeks_ending(get_week_start(day) + timedelta(days=6), 1)

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month that contains ``day``."""
        return cls(
            _month_start(day),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def last_weeks(cls, run_day: date, weeks: int = 1) -> Period:
        """Return the most recent Monday-to-Sunday weeks that ended before ``run_day``."""
        return cls.weeks_ending(get_week_start(run_day) - timedelta(days=1), weeks)

    @classmethod
    def last_months(cls, run_day: date, months: int) -> Period:
        """Return the most recent calendar months that ended before ``run_day``."""
        return cls(
            _month_start(run_day, -months), _month_start(run_day) - timedelta(days=1)
        )

    @classmethod
    def history(cls, start: date, run_day: date) -> Period:
        """Return the period from ``start`` to the last Sunday before ``run_day``."""
        return cls(start, cls.last_weeks(run_day).last)

    @property
    def length(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        """Return every date in the period, in order."""
        return [self.first + timedelta(days=offset) for offset in range(self.length)]

    def months(self) -> list[Period]:
        """Split the period at month boundaries. The first and last months may be partial."""
        periods = []
        first = self.first
        while first <= self.last:
            next_month_start = _month_start(first, 1)
            periods.append(
                Period(first, min(self.last, next_month_start - timedelta(days=1)))
            )
            first = next_month_start
        return periods

    def extended_back(self, days: int) -> Period:
        """Return the period with its start moved ``days`` days earlier."""
        return Period(self.first - timedelta(days=days), self.last)

    def prior(self) -> Period:
        """Return the period of equal length that ends the day before this one starts."""
        return Period(self.with_prior().first, self.first - timedelta(days=1))

    def with_prior(self) -> Period:
        """Return the prior period and this one combined: the date range a comparison reads."""
        return self.extended_back(self.length)

    def whole_weeks(self) -> Period:
        """Return the full Monday-to-Sunday weeks within the period.

        If there are none, fall back to the last full week that ends on or before ``last``.
        """
        last_week = Period.last_weeks(self.last + timedelta(days=1))
        first_monday = get_week_start(self.first + timedelta(days=6))
        return Period(min(first_monday, last_week.first), last_week.last)


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge overlapping or adjacent periods and return them sorted by start date."""
    merged = []
    for period in sorted(periods, key=lambda period: period.first):
        if merged and (period.first - merged[-1].last).days <= 1:
            merged[-1] = Period(merged[-1].first, max(merged[-1].last, period.last))
        else:
            merged.append(period)
    return merged
