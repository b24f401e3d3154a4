"""Default reporting dates and settings. Each can be overridden through a job argument."""

from datetime import date

from aislestats.periods import Period

# Default run date for reports. It is fixed so that calls without arguments are reproducible;
# the CLI passes today's date instead.
RUN_DAY = date(2026, 9, 16)

# Start date for full-history reports.
HISTORY_START = date(2023, 4, 3)

# Default custom date ranges for the category tab and the item table.
CATEGORY_TAB_RANGE = Period(date(2026, 8, 5), date(2026, 9, 10))
ITEM_TABLE_RANGE = Period(date(2026, 7, 1), date(2026, 8, 15))

# Start date for backfills.
BACKFILL_START = date(2024, 1, 1)

# The purchase model scores sessions on or after this date and trains on earlier ones.
SCORING_START = date(2026, 6, 1)

# Focus groups that get their own column in the channel matrix.
MATRIX_FOCUS_KEYS = ("garden", "sofas", "dining_tables", "dining_chairs", "mattresses")
