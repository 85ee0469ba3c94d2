"""Calendar arithmetic on timestamps without a time zone (``timestamp_ntz``).

Several built-ins (``timestamp_diff``, ``date_trunc``, ``date_format``) first convert these values
to the session time zone, which shifts them near daylight-saving transitions. These helpers do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_part,
    expr,
    format_string,
    hour,
    lit,
    make_dt_interval,
    make_ym_interval,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods between two timestamps, rather than date boundaries."""
    return date_part(lit("DAY"), end - start).cast("bigint")


def subtract_months(timestamp: Column, months: int) -> Column:
    """Subtract calendar months, keeping the time of day and clamping to the month's last day."""
    return timestamp - make_ym_interval(lit(0), lit(months))


def month_start(column: str) -> Column:
    """Return the first day of the month for a date or timestamp column."""
    return trunc(col(column).cast("date"), "month")


def format_year_month(year: Column, month: Column) -> Column:
    """Format a year and month as ``YYYY-MM``."""
    return format_string("%04d-%02d", year, month)


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    midnight = col(column).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(column))


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret a timestamp as UTC, to the second, where an instant is needed (e.g. watermarks)."""
    return timestamp_seconds((timestamp - _epoch()).cast("bigint"))


def try_parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse a ``timestamp_ntz`` to the second; return null if invalid or outside years 1-9999."""
    # Specifying the era rejects year 0, and a year beyond 9999 would require a plus sign.
    utc_text = when(~text.contains("+"), concat(text, lit(" Z AD")))
    instant = try_to_timestamp(utc_text, lit(f"{pattern} X G"))
    return _epoch() + unix_seconds(instant).cast("interval second")
