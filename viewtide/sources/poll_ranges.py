"""Response tables partitioned by poll range, so that a batch of polls reads only the relevant files.

A poll's range is ``poll_id // POLLS_PER_RANGE``. Ids may be sparse (timestamps, for example), so each partition
``poll_range=<first>`` covers a span of ranges sized to the data. The latest entry in the adjacent ``_ranges`` folder
records the reserved response ids and the upper bound of each multi-range partition. Tables without ``_ranges`` are
unpartitioned. They are fully supported, but every file footer has to be read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    expr,
    lit,
    percentile_approx,
    shiftright,
    zeroifnull,
)
from pyspark.sql.types import StructType

from viewtide.sources import files
from viewtide.sources.manifests import read_latest_entry, publish_entry
from viewtide.sources.observed import compute_metrics
from viewtide.sources.tables import POLL_RANGE, conform_to_schema, empty_table

_RANGE_BITS = 6
POLLS_PER_RANGE = 1 << _RANGE_BITS
_FEW_SPANS, _MOST_SPANS = 8, 1024
_ROWS_PER_SPAN = 100_000


class PollSpan(NamedTuple):
    """The poll ranges from ``first`` to ``last``, inclusive."""

    first: int
    last: int


def poll_range() -> Column:
    """Return an expression for the range containing a row's ``poll_id``."""
    return shiftright("poll_id", _RANGE_BITS)


def compute_poll_spans(df: DataFrame) -> list[PollSpan]:
    """Return sorted, disjoint spans that cover every ``poll_id`` in ``df``.

    With up to ``_FEW_SPANS`` distinct ranges, each gets its own span. Otherwise, quantile boundaries give spans with
    roughly equal row counts, regardless of how the ids are spaced.
    """
    ranges_df = df.select(poll_range().alias(POLL_RANGE)).dropna()
    if len(distinct_ranges := ranges_df.distinct().take(_FEW_SPANS + 1)) <= _FEW_SPANS:
        return sorted(PollSpan(range_id, range_id) for (range_id,) in distinct_ranges)
    probabilities = ", ".join(f"{i / _MOST_SPANS}D" for i in range(_MOST_SPANS))
    quantiles = percentile_approx(POLL_RANGE, expr(f"array({probabilities})"))
    n_rows, min_range, max_range, bounds = ranges_df.agg(
        F.count("*"), F.min(POLL_RANGE), F.max(POLL_RANGE), quantiles
    ).first()
    n_spans = min(max(n_rows // _ROWS_PER_SPAN, _FEW_SPANS), _MOST_SPANS)
    span_bounds = (bounds[i * _MOST_SPANS // n_spans] for i in range(1, n_spans))
    starts = sorted(
        {min_range, *(bound for bound in span_bounds if min_range < bound <= max_range)}
    )
    return [
        PollSpan(start, next_start - 1)
        for start, next_start in zip(starts, [*starts[1:], max_range + 1])
    ]


@dataclass(frozen=True)
class ResponseTable:
    """One feed's response table at ``path``. New tables are range-partitioned; unpartitioned ones keep their layout."""

    spark: SparkSession
    path: str
    schema: StructType

    def has_ranges(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_ranges")

    def read(self, spans: Sequence[PollSpan]) -> DataFrame:
        """Read the responses in ``spans``, pruning partitions outside them. The result may include other responses."""
        paths = self._folders(spans) if self.has_ranges() else [self.path]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def reserve_ids(self, count: int) -> int:
        """Reserve ``count`` response ids above all stored ids and return the first. Creates the table if it is missing.

        A run that fails before writing them only leaves a gap in the id sequence.
        """
        if files.exists(self.spark, self.path) and not self.has_ranges():
            return (
                compute_metrics(
                    self.read(()).select("response_id"),
                    last=zeroifnull(F.max("response_id")),
                )["last"]
                + 1
            )
        version, entry = self._newest_entry()
        last_id = entry["last_response_id"]
        publish_entry(
            self.spark,
            f"{self.path}/_ranges",
            version + 1,
            entry | {"last_response_id": last_id + count},
        )
        return last_id + 1

    def append(
        self, responses_df: DataFrame, spans: Sequence[PollSpan] | None = None
    ) -> None:
        """Append responses whose ids have been reserved. Pass ``spans`` that cover every row to avoid an extra scan."""
        conformed_df = conform_to_schema(responses_df, self.schema)
        if self.has_ranges():
            spans = compute_poll_spans(conformed_df) if spans is None else spans
            self._widen_folders(spans)
            starts = lit([span.first for span in spans]).cast("array<long>")
            partition_value = array_max(
                F.filter(starts, lambda start: start <= poll_range())
            )
            # Rebalancing keeps the file count per partition low while splitting partitions too large for one task.
            partitioned_df = conformed_df.withColumn(POLL_RANGE, partition_value).hint(
                "rebalance", POLL_RANGE
            )
            # Sorting lets a poll_id filter skip non-matching row groups and pages within each file.
            partitioned_df = partitioned_df.sortWithinPartitions(POLL_RANGE, "poll_id")
            partitioned_df.write.partitionBy(POLL_RANGE).mode("append").parquet(
                self.path
            )
        else:
            conformed_df.write.mode("append").parquet(self.path)

    def _newest_entry(self) -> tuple[int, dict]:
        version, entry = read_latest_entry(self.spark, f"{self.path}/_ranges")
        return version, {"last_response_id": 0, "reach": []} | (entry or {})

    def _widen_folders(self, spans: Sequence[PollSpan]) -> None:
        """Publish extended partition bounds before writing data, so that a failed run cannot hide rows from readers."""
        version, entry = self._newest_entry()
        upper_bounds = dict(entry["reach"])
        if extended_bounds := {
            first: last
            for first, last in spans
            if last > upper_bounds.get(first, first)
        }:
            entry["reach"] = sorted((upper_bounds | extended_bounds).items())
            publish_entry(self.spark, f"{self.path}/_ranges", version + 1, entry)

    def _folders(self, spans: Sequence[PollSpan]) -> list[str]:
        """Return the partition paths overlapping ``spans``. Skips the folder listing if each span is a single range."""
        upper_bounds = dict(self._newest_entry()[1]["reach"])
        prefix = f"{POLL_RANGE}="
        if all(first == last for first, last in spans):
            starts = {*upper_bounds, *(span.first for span in spans)}
        else:
            names = (
                name.removeprefix(prefix)
                for name in files.list_names(self.spark, self.path)
            )
            starts = {int(name) for name in names if name.removeprefix("-").isdecimal()}
        partition_paths = (
            f"{self.path}/{prefix}{start}"
            for start in sorted(starts)
            if any(
                start <= last and first <= upper_bounds.get(start, start)
                for first, last in spans
            )
        )
        return [path for path in partition_paths if files.exists(self.spark, path)]
