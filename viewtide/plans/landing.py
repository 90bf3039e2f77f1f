"""Load batches of raw landing lines into the response tables, and from there into the store.

Responses are deduplicated on a digest of their feed and text, both within and across batches.
Loads are therefore idempotent, and a partially completed run is safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.types import StructType

from viewtide import schemas
from viewtide.feeds.landing import (
    CORRUPT_LINES_SCHEMA,
    corrupt_lines,
    build_line_report,
    parse_lines,
    filter_valid_lines,
)
from viewtide.feeds.responses import COUNTERS, FEEDS, Feed, ResponsesByFeed
from viewtide.operators.rows import dedupe_first
from viewtide.operators.skew import join_dimension
from viewtide.plans.ingest import ingest_polls
from viewtide.sources.observed import compute_metrics
from viewtide.sources.poll_ranges import ResponseTable, compute_poll_spans
from viewtide.sources.scratch import stage, stage_with_metrics
from viewtide.sources.store import Store
from viewtide.sources.tables import Tables, conform_to_schema, empty_table

_QUARANTINE_TABLE = "corrupt_lines"


def parse_landing(lines: DataFrame, output: Tables) -> DataFrame:
    """Append a batch to the response and quarantine tables in ``output``, and return its line report."""
    parsed, stored_responses = _append_delivery(parse_lines(lines), output)
    responses = {
        feed: join_dimension(
            filter_valid_lines(parsed, feed).select("line_id", "digest"), df, ["digest"]
        )
        for feed, df in stored_responses.items()
    }
    return build_line_report(responses, corrupt_lines(parsed))


def ingest_landing(
    store: Store, lines: DataFrame, output: Tables, lexicon: DataFrame
) -> DataFrame:
    """Parse a batch of complete polls into ``output``, ingest the new ones, and return their log rows.

    A poll requests counters last, so any counters response marks it as complete. Lines without a
    valid timestamp are quarantined as corrupt, since a snapshot requires one.
    """
    parsed, responses = _append_delivery(parse_lines(lines, require_time=True), output)
    completed_polls = stage(
        filter_valid_lines(parsed, COUNTERS).select("poll_id").distinct()
    )
    return ingest_polls(
        store,
        completed_polls,
        {feed: df.drop("digest") for feed, df in responses.items()},
        lexicon,
    )


def partition_feeds(tables: Tables, output_dir: str) -> Tables:
    """Copy the lexicon and the five feeds to a new ``output_dir``, partitioning the feeds by poll id range."""
    output = Tables(tables.spark, output_dir)
    tables.lexicon.write.parquet(output.path("sentiment_lexicon"))
    for feed in FEEDS:
        if output.has(feed.table):
            raise FileExistsError(output.path(feed.table))
        target = _open_response_table(output, feed)
        responses = tables.spark.read.schema(target.schema).parquet(
            tables.path(feed.table)
        )
        target.reserve_ids(
            compute_metrics(
                responses.select("response_id"), last=zeroifnull(F.max("response_id"))
            )["last"]
        )
        target.append(responses)
    return output


def _append_delivery(
    parsed: DataFrame, output: Tables
) -> tuple[DataFrame, ResponsesByFeed]:
    """Append new responses, assigning ids above the existing ones in line order.

    Returns the staged ``parsed`` DataFrame and all responses now stored in the batch's poll ranges.
    """
    line_id = col("line_id")
    is_valid = col("poll_id").isNotNull()
    last_lines = {
        feed.name: F.max(when(is_valid & (col("feed") == feed.name), line_id))
        for feed in FEEDS
    }
    poll_bounds = {"first_poll": F.min("poll_id"), "last_poll": F.max("poll_id")}
    parsed, metrics = stage_with_metrics(
        parsed, first_line=zeroifnull(F.min(line_id)), **last_lines, **poll_bounds
    )
    in_poll_range = col("poll_id").between(
        lit(metrics["first_poll"]), lit(metrics["last_poll"])
    )
    responses = {}
    spans = compute_poll_spans(parsed)
    for feed in FEEDS:
        table = _open_response_table(output, feed)
        last_line = metrics[feed.name]
        first_id = table.reserve_ids(
            0 if last_line is None else last_line - metrics["first_line"] + 1
        )
        if last_line is not None:
            existing = table.read(spans).filter(in_poll_range)
            new_rows = dedupe_first(
                filter_valid_lines(parsed, feed), ["digest"], ["line_id"]
            ).join(existing, "digest", "left_anti")
            table.append(
                new_rows.withColumn(
                    "response_id", line_id - metrics["first_line"] + first_id
                ),
                spans,
            )
        responses[feed] = table.read(spans)
    _quarantine_corrupt_lines(corrupt_lines(parsed), output)
    return parsed, responses


def _quarantine_corrupt_lines(lines: DataFrame, output: Tables) -> None:
    spark = output.spark
    path = output.path(_QUARANTINE_TABLE)
    existing = empty_table(spark, CORRUPT_LINES_SCHEMA)
    if output.has(_QUARANTINE_TABLE):
        if lines.isEmpty():
            return
        existing = spark.read.schema(CORRUPT_LINES_SCHEMA).parquet(path)
    new_lines = join_dimension(
        lines, existing.select("digest").distinct(), ["digest"], "left_anti"
    )
    conform_to_schema(new_lines, CORRUPT_LINES_SCHEMA).write.mode("append").parquet(
        path
    )


def _open_response_table(output: Tables, feed: Feed) -> ResponseTable:
    schema = StructType([*schemas.TABLES[feed.table], CORRUPT_LINES_SCHEMA["digest"]])
    return ResponseTable(output.spark, output.path(feed.table), schema)
