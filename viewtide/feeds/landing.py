"""Parsing of raw JSON Lines into typed responses for the five feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    posexplode_outer,
    sha2,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType

from viewtide import schemas
from viewtide.feeds.responses import (
    CHANNELS,
    CHARTS,
    COMMENTS,
    COUNTERS,
    FEEDS,
    VIDEOS,
    Feed,
    ResponsesByFeed,
)
from viewtide.functions.times import parse_utc
from viewtide.operators.rows import union_all

CORRUPT_LINES_SCHEMA = schemas.make_struct(
    line_id=schemas.LONG, feed=schemas.TEXT, raw_line=schemas.TEXT, digest=BinaryType()
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# The id field and representative value field shown in the line report for each feed.
_REPORTED_FIELDS = {
    CHARTS: ("item.id", "region"),
    VIDEOS: ("item.id", "item.snippet.title"),
    CHANNELS: ("item.id", "item.statistics.subscriberCount"),
    COMMENTS: ("video_id", "item.snippet.topLevelComment.snippet.textOriginal"),
    COUNTERS: ("item.id", "item.statistics.viewCount"),
}


def parse_lines(lines: DataFrame, require_time: bool = False) -> DataFrame:
    """Parse each ``raw_line`` once, into the struct column named after its ``feed``, and add its ``digest``.

    Corrupt lines have a null ``poll_id`` and are the only ones that keep their raw text. With
    ``require_time``, lines without a valid ``fetched_at`` are also treated as corrupt.
    """
    parsed = lines.withColumns(
        {
            feed.name: when(col("feed") == feed.name, _parse_response(feed))
            for feed in FEEDS
        }
    )
    poll_id, fetched_at = (
        coalesce(*(f"{feed.name}.{name}" for feed in FEEDS))
        for name in ("poll_id", "fetched_at")
    )
    parsed = parsed.withColumn(
        "poll_id",
        when(parse_utc(fetched_at).isNotNull(), poll_id) if require_time else poll_id,
    )
    digest = unhex(sha2(concat_ws("\n", "feed", "raw_line"), 256))
    return parsed.withColumns(
        {"digest": digest, "raw_line": when(col("poll_id").isNull(), col("raw_line"))}
    )


def _parse_response(feed: Feed) -> Column:
    """Parse a line as a struct, or null unless it is exactly one JSON object that matches the schema and has a ``poll_id``."""
    fields = {
        field.name: field.dataType
        for field in schemas.TABLES[feed.table]
        if field.name != "response_id"
    }
    response_schema = schemas.make_struct(**fields | {"fetched_at": schemas.TEXT})
    # Spark's JSON parser ignores anything after the first value. To detect trailing content, wrap the line
    # in an array ending with a sentinel, which is the second element only if the line holds exactly one value.
    sentinel = xxhash64("raw_line")
    wrapped_json = concat(
        lit('{"list":['),
        "raw_line",
        lit(',{"poll_id":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    wrapper = from_json(
        wrapped_json,
        schemas.make_struct(list=ArrayType(response_schema), fault=schemas.TEXT),
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(parsed: Column) -> Column:
        first = get(parsed["list"], 0)
        second = get(parsed["list"], 1)
        return when(
            parsed["fault"].isNull()
            & first["poll_id"].isNotNull()
            & (second["poll_id"] == sentinel),
            first,
        )

    # Bind the parsed value to a lambda argument so the JSON is not reparsed for each reference.
    return transform(array(wrapper), extract_single_object)[0]


def corrupt_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that ``parse_lines`` marked as corrupt, with their raw text."""
    return parsed.filter("poll_id IS NULL").select(*CORRUPT_LINES_SCHEMA.names)


def filter_valid_lines(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid lines with ``line_id``, ``digest`` and all response table columns except ``response_id``."""
    lines = parsed.filter(col("poll_id").isNotNull() & (col("feed") == feed.name))
    return lines.select("line_id", "digest", f"{feed.name}.*").withColumn(
        "fetched_at", parse_utc("fetched_at")
    )


def build_line_report(
    responses: ResponsesByFeed, corrupt_lines: DataFrame
) -> DataFrame:
    """Report the status of every line: one row per item, or a single row at position 0 if it produced no items."""
    corrupt_report = corrupt_lines.select(
        "line_id", lit(0).alias("position"), "feed", lit("corrupt").alias("status")
    )
    return union_all(
        [
            *(_build_item_report(df, feed) for feed, df in responses.items()),
            corrupt_report,
        ]
    )


def _build_item_report(responses: DataFrame, feed: Feed) -> DataFrame:
    succeeded = col("error").isNull()
    has_item = col("index").isNotNull()
    id_path, value_path = _REPORTED_FIELDS[feed]
    return responses.select(
        "*", posexplode_outer(when(succeeded, col("items"))).alias("index", "item")
    ).select(
        "line_id",
        coalesce(col("index") + 1, lit(0)).alias("position"),
        lit(feed.name).alias("feed"),
        when(succeeded, "ok").otherwise("failed").alias("status"),
        "poll_id",
        "fetched_at",
        when(has_item, col(id_path)).alias("item_id"),
        when(has_item, col(value_path)).alias("item_value"),
    )
