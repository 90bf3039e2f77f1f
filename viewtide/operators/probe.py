"""Key lookups in a large table, at a cost that scales with the batch size rather than the table size."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from viewtide.session import overridden
from viewtide.sources.scratch import stage_with_metrics

MOST_PUSHED_KEYS = 4096

_KEYS_PER_IN_FILTER = 256
_PUSHDOWN_SETTINGS = {
    # IN lists up to this length are pushed down to Parquet value by value. Longer ones only push down a min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_IN_FILTER),
    # With dictionary filtering, Parquet would decode the column's dictionary again for each value.
    "parquet.filter.dictionary.enabled": "false",
}


def rows_with_keys(
    table: DataFrame, keys: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields the rows of ``table`` matching the single string column of ``keys``.

    Write or collect the rows inside the ``with`` block.

    Up to ``MOST_PUSHED_KEYS`` distinct keys are pushed down as a Parquet filter, which skips the files, row groups
    and pages whose ranges contain none of them. Larger key sets use a semi join, broadcast if their stored size is
    within the session's threshold. Only above that is the table shuffled. All three strategies return the same rows.
    The keys are read eagerly by this call, so the block may be entered later and from another thread.
    """
    (key_col,) = keys.columns
    distinct_keys, metrics = stage_with_metrics(keys.dropna().distinct(), n=count("*"))
    if metrics["n"] > MOST_PUSHED_KEYS:
        return nullcontext(table.join(distinct_keys, key_col, "left_semi"))
    literals = sorted(
        f"string(X'{hex_key}')"
        for (hex_key,) in distinct_keys.select(F.hex(key_col)).collect()
    )
    in_lists = (
        ", ".join(literals[start : start + _KEYS_PER_IN_FILTER])
        for start in range(0, len(literals), _KEYS_PER_IN_FILTER)
    )
    return _enable_pushdown(
        table.filter(
            " OR ".join(f"{key_col} IN ({in_list})" for in_list in in_lists) or "false"
        )
    )


@contextmanager
def _enable_pushdown(rows: DataFrame) -> Iterator[DataFrame]:
    with overridden(rows.sparkSession, _PUSHDOWN_SETTINGS):
        yield rows
