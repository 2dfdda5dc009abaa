"""Default date parameters for the queries."""

from datetime import date, datetime

TODAY = date(2026, 5, 13)
NOW = datetime(2026, 5, 13, 23, 40)
# The earliest summary date included in reports and exports.
ARCHIVE_START = date(2026, 1, 28)
LAST_ARCHIVED_DAY = date(2026, 5, 10)
# The archive lags behind the readings. Relative to this date, "yesterday" is the last archived day.
ARCHIVE_TODAY = date(2026, 5, 11)
