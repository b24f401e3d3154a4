"""Date and microsecond timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    lit,
    month,
    octet_length,
    pmod,
    raise_error,
    trunc,
    when,
    year,
)

from aislestats.periods import Period, merge_periods, shard_name

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def try_parse_shard_date(date_str: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` string as a date, returning null if it is malformed.

    This runs on every event, and casting is several times faster than parsing with a format. The
    cast accepts a trailing space or ``T``, so the last character is validated first.
    """
    iso_date = concat_ws(
        "-", date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )
    ends_in_digit = (octet_length(date_str) == 8) & date_str.substr(8, 1).between(
        "0", "9"
    )
    return when(ends_in_digit, iso_date.try_cast("date"))


def parse_shard_date(date_str: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, failing the job on malformed non-null input."""
    parse_error = raise_error(concat(lit("malformed event_date: "), date_str))
    return coalesce(
        try_parse_shard_date(date_str), when(date_str.isNotNull(), parse_error)
    )


def shard_in_period(period: Period, column: str = "event_date") -> Column:
    """Check whether a shard name is in ``period``, comparing strings to allow scan pruning."""
    return col(column).between(shard_name(period.first), shard_name(period.last))


def shard_in_any_period(periods: Iterable[Period]) -> Column:
    """Check whether a shard name is in any period. The scan prunes the days between periods."""
    return in_any_period(periods, "event_date", shard_name)


def in_any_period(
    periods: Iterable[Period],
    column: str,
    format_date: Callable[[date], str] = date.isoformat,
) -> Column:
    """Check whether ``column``, a date or a string in ``format_date`` form, is in any period."""
    ranges = [
        f"'{format_date(period.first)}' AND '{format_date(period.last)}'"
        for period in merge_periods(periods)
    ]
    return expr(
        " OR ".join(f"{column} BETWEEN {bounds}" for bounds in ranges) or "false"
    )


def week_of(date_col: str) -> Column:
    """Truncate a date column to the Monday of its week."""
    return trunc(date_col, "week")


def month_of(date_col: str) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return col(date_col).cast("string").substr(1, 7)


def month_index(date_col: str) -> Column:
    """Convert a date column to a sequential month number for computing month differences."""
    return year(date_col) * 12 + month(date_col)


def floor_timestamp(timestamp_us: str, interval_us: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_us``. Handles pre-1970 timestamps."""
    return col(timestamp_us) - pmod(timestamp_us, lit(interval_us))


def utc_day(timestamp_us: Column) -> Column:
    """Return the UTC date of a timestamp column as ``yyyy-MM-dd``."""
    epoch_days = (timestamp_us - pmod(timestamp_us, lit(DAY_US))) / DAY_US
    return date_from_unix_date(epoch_days.cast("int")).cast("string")


def utc_day_name(timestamp_us: int) -> str:
    """Return the UTC date of a scalar timestamp, formatted as in ``utc_day``."""
    return str(date(1970, 1, 1) + timedelta(days=timestamp_us // DAY_US))
