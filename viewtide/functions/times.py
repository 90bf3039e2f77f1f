"""UTC timestamp and date expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    current_timezone,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from viewtide.functions import ColumnOrName, as_column

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_utc(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime into a timestamp, assuming UTC if it has no time zone; null if invalid.

    Spark's cast alone is too lenient: it parses ``10:00:00`` as a time today and ``2024`` as January 1.
    """
    text = as_column(text)
    normalized = (
        when(
            current_timezone().isin("UTC", "Etc/UTC")
            | text.rlike(rf"{_TIMEZONE_PATTERN}\z"),
            text,
        )
        .when(text.contains(":"), concat(text, lit("Z")))
        .otherwise(concat(text, lit("T00:00:00Z")))
    )
    return when(
        text.rlike(rf"^{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?\z"),
        normalized.try_cast("timestamp"),
    )


def format_ingest_timestamp(timestamp: ColumnOrName) -> Column:
    """An instant as the store writes it: zoneless UTC text such as ``2024-05-01T08:30:00.000000``."""

    def format_part(unit_micros: int, period_micros: int, width: int) -> Column:
        return lpad(
            _extract_time_part(timestamp, unit_micros, period_micros).cast("string"),
            width,
            "0",
        )

    time_of_day = concat_ws(
        ":",
        format_part(MICROS_PER_HOUR, MICROS_PER_DAY, 2),
        format_part(MICROS_PER_MINUTE, MICROS_PER_HOUR, 2),
        format_part(MICROS_PER_SECOND, MICROS_PER_MINUTE, 2),
    )
    return concat(
        utc_day(timestamp).cast("string"),
        lit("T"),
        time_of_day,
        lit("."),
        format_part(1, MICROS_PER_SECOND, 6),
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the 24-hour periods (not calendar days) from ``start`` to ``end``, rounded down."""
    return _floor_divide(micros_between(start, end), MICROS_PER_DAY)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        _floor_divide(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return _extract_time_part(timestamp, MICROS_PER_HOUR, MICROS_PER_DAY)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def _extract_time_part(
    timestamp: ColumnOrName, unit_micros: int, period_micros: int
) -> Column:
    return (pmod(unix_micros(timestamp), lit(period_micros)) / unit_micros).cast("int")


def _floor_divide(micros: Column, unit_micros: int) -> Column:
    # Subtracting the remainder first keeps the floating-point division exact.
    return ((micros - pmod(micros, lit(unit_micros))) / unit_micros).cast("long")
