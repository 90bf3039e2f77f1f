"""Read CSV files as numbered records in a single scan, parallelized across file splits.

Whether a line ends inside or outside a quoted cell depends on the state it started in. A task cannot know that state
for the first line of its split, so it speculatively runs this two-state machine from both states and stores both
results. Composing the end states of the splits in file order then determines the correct result and the record offset
for each split. Only the lines of multiline records are shuffled.
"""

import csv
import sys
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    from_csv,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewtide.sources.scratch import stage_with_metrics

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Setting lineSep to \n makes the parser preserve line breaks inside cells.
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)
# Per-line state for a split that starts outside (0) or inside (1) a quoted cell: the running count of records started,
# whether the line is part of a multiline record, and whether it ends inside a quoted cell.
_PARSE_STATE_FIELDS = {"record": "long", "is_piece": "boolean", "is_open": "boolean"}
_SPECULATIVE_PARSE_FIELDS = {
    f"{name}_{state}": dtype
    for state in (0, 1)
    for name, dtype in _PARSE_STATE_FIELDS.items()
}
_SPECULATIVE_PARSE_FIELDS |= {"place": "long", "is_last": "boolean"}


class CsvRecords(NamedTuple):
    """Parsed CSV data: ``header`` column names, and ``rows`` with a 1-based ``line_no`` and a ``cells`` struct."""

    header: list[str]
    rows: DataFrame

    def cell(self, name: str) -> Column:
        return col(f"cells.c{self.header.index(name)}").alias(name)


def read_csv_records(
    spark: SparkSession, path: str, multiline: bool = True
) -> CsvRecords:
    """Read the records after each file's header, numbered consecutively in file name and line order.

    A quote opens a quoted cell only at the start of the cell; elsewhere it is literal text. Repeated headers are kept
    as records and blank lines are skipped. Raises ``ValueError`` if headers differ between files or a file ends inside
    a quoted cell. If ``multiline`` is false, each line is a separate record.
    """
    file_path = col("_metadata.file_path").alias("file")
    block_start = col("_metadata.file_block_start").alias("start")
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value", file_path, block_start, xxhash64(file_path, block_start).alias("split")
    )
    line = col("value")
    has_quote = col("value").contains('"') & lit(multiline)
    open_from_outside = has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    open_from_inside = ~has_quote | concat(lit('"'), line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    is_blank = line.isin("", "\r")
    parse_udf = arrow_udf(
        _parse_speculatively,
        ", ".join(map(" ".join, _SPECULATIVE_PARSE_FIELDS.items())),
    )
    lines_df = lines_df.select(
        "*",
        inline(
            array(parse_udf("split", open_from_outside, open_from_inside, is_blank))
        ),
    )

    is_header = (col("start") == 0) & (col("record_0") == 1) & ~is_blank
    end_state = struct(
        "file", "start", "split", "record_0", "is_open_0", "record_1", "is_open_1"
    )
    lines_df, metrics = stage_with_metrics(
        lines_df,
        headers=collect_set(when(is_header, line)),
        ends=collect_list(when(col("is_last"), end_state)),
        has_pieces=F.max("is_open_0"),
    )
    headers = {tuple(next(csv.reader([header]))) for header in metrics["headers"]}
    if len(headers) > 1:
        raise ValueError(
            f"the files of {path} have different header lines, such as {sorted(headers)[:2]}"
        )
    header = list(min(headers, default=()))

    # Safe to broadcast: there is one row per split, and the driver already holds the list of splits.
    resolved_df = lines_df.join(
        broadcast(spark.createDataFrame(_resolve_split_states(metrics["ends"]))),
        "split",
    )
    record_number, is_fragment = (
        expr(f"if(begins_inside, {name}_1, {name}_0)")
        for name in ("record", "is_piece")
    )
    numbered_df = resolved_df.filter(record_number > col("header_record")).withColumn(
        "line_no", col("before") + record_number
    )
    records_df = numbered_df.filter(~is_fragment & ~is_blank).select("line_no", "value")
    if metrics["has_pieces"]:
        sorted_lines = sort_array(collect_list(struct("start", "place", "value")))[
            "value"
        ]
        records_df = records_df.union(
            numbered_df.filter(is_fragment)
            .groupBy("line_no")
            .agg(array_join(sorted_lines, "\n"))
        )

    schema_ddl = ", ".join(f"c{i} string" for i in range(max(len(header), 1)))
    cells = from_csv(regexp_replace("value", r"\r\z", ""), schema_ddl, _CSV_OPTIONS)
    return CsvRecords(header, records_df.select("line_no", cells.alias("cells")))


def _resolve_split_states(end_states: list[Row]) -> pa.Table:
    """Return each split's initial quote state, record offset (``before``) and split-relative header record number."""
    start_states, total_records = [], 0
    for file_path, file_end_states in groupby(
        sorted(end_states), key=lambda end_state: end_state.file
    ):
        in_quotes, n_records = False, 0
        for end_state in file_end_states:
            start_states.append(
                (
                    end_state.split,
                    in_quotes,
                    total_records + n_records - 1,
                    1 - n_records,
                )
            )
            n_records = n_records + end_state[f"record_{in_quotes:d}"]
            in_quotes = end_state[f"is_open_{in_quotes:d}"]
        if in_quotes:
            raise ValueError(f"{file_path} ends inside a quoted cell")
        total_records += max(n_records - 1, 0)
    columns = {
        "split": pa.int64(),
        "begins_inside": pa.bool_(),
        "before": pa.int64(),
        "header_record": pa.int64(),
    }
    return pa.Table.from_pylist(
        [dict(zip(columns, state)) for state in start_states], pa.schema(columns)
    )


def _parse_speculatively(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield ``_SPECULATIVE_PARSE_FIELDS`` for a task's lines, given in file order as a split id and three flags."""
    current_split, n_lines, states = None, 0, []
    for batch, next_batch in pairwise(chain(batches, [None])):
        splits, *flags = (column.to_numpy(zero_copy_only=False) for column in batch)
        is_last = np.append(
            splits[1:] != splits[:-1],
            next_batch is None or next_batch[0][0].as_py() != splits[-1],
        )
        chunks = []
        for start, stop in pairwise(
            [0, *np.flatnonzero(is_last[:-1]) + 1, len(splits)]
        ):
            if splits[start] != current_split:
                current_split, n_lines, states = (
                    splits[start],
                    0,
                    [(0, False), (0, True)],
                )
            results = [
                _compute_parse_states(*(flag[start:stop] for flag in flags), *state)
                for state in states
            ]
            chunks.append(
                [*results[0], *results[1], np.arange(n_lines, n_lines + stop - start)]
            )
            n_lines, states = n_lines + stop - start, [
                (record_numbers[-1], is_open[-1])
                for record_numbers, _, is_open in results
            ]
        yield pa.StructArray.from_arrays(
            [*map(np.concatenate, zip(*chunks)), is_last],
            list(_SPECULATIVE_PARSE_FIELDS),
        )


def _compute_parse_states(
    open_from_outside: np.ndarray,
    open_from_inside: np.ndarray,
    is_blank: np.ndarray,
    n_records: int,
    in_quotes: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the ``_PARSE_STATE_FIELDS`` arrays for one initial state.

    Each line preserves, toggles or resets the quote state, so only the toggles since the last reset matter.
    """
    toggle_parity = np.logical_xor.accumulate(open_from_outside & ~open_from_inside)
    last_reset = np.maximum.accumulate(
        np.where(
            open_from_outside == open_from_inside, np.arange(len(toggle_parity)), -1
        )
    )
    is_open = (
        toggle_parity
        ^ np.append(open_from_outside ^ toggle_parity, in_quotes)[last_reset]
    )
    is_continuation = np.append(in_quotes, is_open[:-1])
    return (
        n_records + np.cumsum(~is_continuation & ~is_blank),
        is_continuation | is_open,
        is_open,
    )
