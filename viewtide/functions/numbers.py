"""Parsing and validation of numeric strings: API counters, CSV cells and durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    try_add,
    try_multiply,
    when,
)

from viewtide.functions import ColumnOrName, as_column

# Eighteen digits always fit in 64 bits.
_INTEGER_PATTERN = r"[+-]?\d{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_SECONDS_PER_UNIT = {"H": 3600, "M": 60, "S": 1}


def is_counter(text: ColumnOrName) -> Column:
    """Check whether text is an integer, optionally padded with spaces; null for null input."""
    return as_column(text).rlike(rf"^ *{_INTEGER_PATTERN} *\z")


def counter(text: ColumnOrName) -> Column:
    """Parse a counter validated by ``is_counter``, treating null as 0."""
    return coalesce(text, lit("0")).try_cast("long")


def whole_number(cell: ColumnOrName) -> Column:
    """Parse an integer from a CSV cell, which exports may write as ``12.0``; null if invalid."""
    return regexp_extract(cell, rf"^ *({_INTEGER_PATTERN})(?:\.0+)? *\z", 1).try_cast(
        "long"
    )


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite; null for null input."""
    return F.abs(number) < float("inf")


def duration_seconds(text: ColumnOrName) -> Column:
    """Parse a ``PT4M13S`` duration or a plain number (truncated toward zero) into seconds; 0 if invalid.

    Only the ``PT`` form is supported, so ``P1DT2H`` returns 0, as does any value that overflows 64 bits.
    """
    text = as_column(text)
    iso_seconds = lit(0).cast("long")
    for unit, seconds in _SECONDS_PER_UNIT.items():
        iso_seconds = try_add(
            iso_seconds, try_multiply(_sum_duration_unit(text, unit), lit(seconds))
        )
    # The range check skips the exact but expensive decimal cast for extreme exponents.
    is_number = text.rlike(rf"^ *{_DECIMAL_PATTERN} *\z") & F.abs(
        text.try_cast("double")
    ).between(1, 1e19)
    # Truncate excess fractional digits first, because the cast would round them.
    numeric_seconds = (
        regexp_replace(text, r"(\.0*+\d{19})\d+", "$1")
        .try_cast("decimal(38,19)")
        .try_cast("long")
    )
    return coalesce(
        when(text.startswith("PT"), iso_seconds).when(is_number, numeric_seconds),
        lit(0),
    )


def _sum_duration_unit(duration: Column, unit: str) -> Column:
    matches = regexp_extract_all(duration, lit(rf"(?<!\d)(\d++){unit}"), 1)
    return aggregate(
        matches, lit(0).cast("long"), lambda acc, x: try_add(acc, x.try_cast("long"))
    )
