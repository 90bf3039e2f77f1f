"""Argmax-style aggregates that select a count by timestamp, or a timestamp by count.

``max(struct(...))`` forces a sort aggregate in every task. Packing the two numbers into one decimal
preserves the ordering and allows a hash aggregate, which matters when scanning the history.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from viewtide.functions import ColumnOrName, as_column

# These exceed the microseconds in ten thousand years and the range of a 64-bit count, respectively.
_TIME_SPAN = Decimal(10**18)
_COUNT_SPAN = Decimal(10**20)


def earliest_time_of_peak(count: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Return the earliest timestamp with the maximum count, or null if there are no counts."""
    return timestamp_micros(
        -_max_with_tiebreaker(as_column(count), -unix_micros(timestamp), _TIME_SPAN)
    )


def latest_count(count: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Return the maximum count at the latest non-null timestamp. Counts must not be null."""
    return _max_with_tiebreaker(unix_micros(timestamp), as_column(count), _COUNT_SPAN)


def earliest_count(count: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Return the maximum count at the earliest non-null timestamp. Counts must not be null."""
    return _max_with_tiebreaker(-unix_micros(timestamp), as_column(count), _COUNT_SPAN)


def _max_with_tiebreaker(
    sort_key: Column, tiebreaker: Column, multiplier: Decimal
) -> Column:
    return (
        F.max(sort_key * lit(multiplier) + tiebreaker)
        - F.max(sort_key) * lit(multiplier)
    ).cast("long")
