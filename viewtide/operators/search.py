"""Find the next value at or above a threshold in series of any length.

Comparing each probe with all later values is quadratic. Instead, each series is split into chunks of
bounded size, and the chunk maxima form a shorter series that is searched recursively.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
)

from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage


def find_first_at_least(
    series: DataFrame, probes: DataFrame, key: str, chunk_size: int = 256
) -> DataFrame:
    """Add a ``found`` struct to each probe, containing the first matching row of its series.

    ``series`` has ``key``, ``place`` (a row number within the key), ``value`` and any other columns.
    A probe has ``key``, ``after`` and ``threshold``, and matches the lowest ``place`` greater than ``after``
    whose value is at least ``threshold``. ``found`` is null if there is no match.
    """

    def chunk_index(position_col: str) -> Column:
        return call_function("div", col(position_col), lit(chunk_size))

    entry = struct(
        "place", *(name for name in series.columns if name not in (key, "place"))
    )
    chunks = stage(
        series.groupBy(key, chunk_index("place").alias("chunk")).agg(
            sort_array(collect_list(entry)).alias("entries"),
            F.max("value").alias("value"),
        )
    )
    same_chunk_results = _search_chunk(
        probes.withColumn("chunk", chunk_index("after")), chunks, key
    )
    later_chunks = chunks.filter(col("chunk") > 0).select(
        key, col("chunk").alias("place"), "value"
    )
    if later_chunks.isEmpty():
        return same_chunk_results

    same_chunk_results = stage(same_chunk_results)
    unmatched_probes = same_chunk_results.filter(col("found").isNull()).select(
        key,
        chunk_index("after").alias("after"),
        "threshold",
        struct(*probes.columns).alias("probe"),
    )
    target_chunks = find_first_at_least(later_chunks, unmatched_probes, key, chunk_size)
    later_chunk_results = _search_chunk(
        target_chunks.select("probe.*", col("found.place").alias("chunk")), chunks, key
    )
    return same_chunk_results.filter(col("found").isNotNull()).unionByName(
        later_chunk_results
    )


def _search_chunk(probes: DataFrame, chunks: DataFrame, key: str) -> DataFrame:
    matches = F.filter(
        "entries",
        lambda row: (row["place"] > col("after")) & (row["value"] >= col("threshold")),
    )
    joined = join_dimension(probes, chunks.drop("value"), [key, "chunk"], "left")
    return joined.withColumn("found", get(matches, 0)).drop("chunk", "entries")
