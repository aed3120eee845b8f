"""The business year used as the default date range for jobs and reports."""

YEAR_START = "2024-07-01"
LAST_QUARTER_START = "2025-04-01"
YEAR_END = "2025-06-30"
