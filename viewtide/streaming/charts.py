"""Streaming jobs over chart responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from viewtide.feeds.charts import (
    chart_entries,
    chart_points,
    region_bit,
    extract_top_chart_entries,
)
from viewtide.feeds.flatten import extract_counter_snapshots
from viewtide.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    hour_start,
    micros_between,
    utc_day,
)
from viewtide.operators.probe import rows_with_keys
from viewtide.operators.rows import dedupe_first, dedupe_last, top_k, union_all
from viewtide.schemas import DATE, INSTANT, INT, LONG, TEXT, make_struct
from viewtide.sources.batch_tables import AppendTable, KeyedTable, SortedTable
from viewtide.sources.scratch import stage
from viewtide.streaming.job import StreamJob


class NewVideoIds(StreamJob):
    """Emits each ID missing from the catalogue once, with its earliest chart entry in the first batch containing it.

    The output table is the only state. Each task deduplicates entries by ID before any shuffle. The batch's IDs are
    then looked up in the catalogue and the output; for small batches, neither table is shuffled or fully scanned.
    """

    _SCHEMA = make_struct(video_id=TEXT, poll_id=LONG, region=TEXT)

    def start(self, responses: DataFrame, videos: DataFrame) -> StreamingQuery:
        def append_new_ids(entries: DataFrame, batch_id: int) -> None:
            first_entries = stage(
                dedupe_first(entries, ["video_id"], ["poll_id", "region"])
            )
            known_ids = videos.select("video_id").union(
                self._ids().read(before=batch_id).select("video_id")
            )
            with rows_with_keys(
                known_ids, first_entries.select("video_id")
            ) as matched_ids:
                existing_ids = stage(matched_ids)
            self._ids().append(
                first_entries.join(existing_ids, "video_id", "left_anti"), batch_id
            )

        return self._launch(
            extract_top_chart_entries(responses).select(*self._SCHEMA.names),
            "append",
            append_new_ids,
        )

    def result(self) -> DataFrame:
        return self._ids().read()

    def _ids(self) -> SortedTable:
        return SortedTable(
            self.spark, f"{self.folder}/emitted", self._SCHEMA, "video_id"
        )


class ChartLeaders(StreamJob):
    """Ranks each region's top ten videos by chart points, over 24-hour windows sliding every six hours."""

    LEADERS = 10

    _BOARD = ["window_start", "region"]
    _SCHEMA = make_struct(
        window_start=INSTANT,
        region=TEXT,
        leader_rank=INT,
        video_id=TEXT,
        points=LONG,
        entry_count=LONG,
    )

    def start(self, responses: DataFrame) -> StreamingQuery:
        totals = (
            chart_entries(responses)
            .groupBy(window("fetched_at", "24 hours", "6 hours"), "region", "video_id")
            .agg(F.sum(chart_points()).alias("points"), count("*").alias("entry_count"))
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )
        return self._launch(totals, "update", self._rerank)

    def result(self) -> DataFrame:
        return self._boards().read()

    def _rerank(self, totals: DataFrame, batch_id: int) -> None:
        # Points never decrease, so only previous leaders and videos updated in this batch need to be ranked.
        batch_leaders = stage(self._top(totals).drop("leader_rank"))
        prev_leaders = (
            self._boards()
            .read(before=batch_id)
            .join(batch_leaders, self._BOARD, "left_semi")
            .drop("leader_rank")
        )
        candidates = dedupe_last(
            batch_leaders.unionByName(prev_leaders),
            [*self._BOARD, "video_id"],
            ["points"],
        )
        self._boards().upsert(self._top(candidates), batch_id)

    def _top(self, totals: DataFrame) -> DataFrame:
        return top_k(
            totals,
            self._BOARD,
            [desc("points"), "video_id"],
            self.LEADERS,
            "leader_rank",
        )

    def _boards(self) -> KeyedTable:
        return self._keyed_table("boards", self._SCHEMA, [*self._BOARD, "leader_rank"])


class ChartSessions(StreamJob):
    """Sessionizes each video's entries across all charts, splitting on gaps longer than 24 hours.

    Spark's session windows require a watermark. Since entries from the same day always share a session,
    the stream instead aggregates per video and day, and adjacent days are merged at read time.
    """

    _SCHEMA = make_struct(
        video_id=TEXT,
        day=DATE,
        first_seen=INSTANT,
        last_seen=INSTANT,
        entries=LONG,
        regions=INT,
        best_rank=INT,
    )

    def start(self, responses: DataFrame) -> StreamingQuery:
        daily_stats = (
            chart_entries(responses)
            .groupBy("video_id", utc_day("fetched_at").alias("day"))
            .agg(
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
                count("*").alias("entries"),
                bit_or(region_bit()).alias("regions"),
                F.min("chart_rank").alias("best_rank"),
            )
        )
        return self._launch(daily_stats, "update", self._days().upsert)

    def result(self) -> DataFrame:
        video_window = Window.partitionBy("video_id").orderBy("day")
        return (
            self._days()
            .read()
            .withColumn(
                "follows_gap",
                micros_between(lag("last_seen").over(video_window), "first_seen")
                > MICROS_PER_DAY,
            )
            .withColumn("session", count_if("follows_gap").over(video_window))
            .groupBy("video_id", "session")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("entries").alias("entry_count"),
                bit_count(bit_or("regions")).alias("region_count"),
                F.min("best_rank").alias("best_rank"),
            )
            .drop("session")
        )

    def _days(self) -> KeyedTable:
        return self._keyed_table("days", self._SCHEMA, ["video_id", "day"])


class ChartCounterJoin(StreamJob):
    """Left-joins each chart entry to view counts fetched by the same poll up to ten minutes later.

    Either side may arrive days late, so a stream-stream join could never evict state. Instead, both
    sides are appended to a table sorted by poll, and each batch reads back only its own poll ID range.
    An entry has a null view count until it is matched.
    """

    MAX_DELAY = 10 * MICROS_PER_MINUTE

    _SCHEMA = make_struct(
        response_id=LONG,
        poll_id=LONG,
        region=TEXT,
        chart_rank=INT,
        video_id=TEXT,
        charted_at=INSTANT,
        counted_at=INSTANT,
        view_count=LONG,
    )

    def start(
        self, chart_responses: DataFrame, counter_responses: DataFrame
    ) -> StreamingQuery:
        entries = chart_entries(chart_responses).withColumnRenamed(
            "fetched_at", "charted_at"
        )
        counts = extract_counter_snapshots(counter_responses).select(
            "poll_id", "video_id", col("fetched_at").alias("counted_at"), "view_count"
        )
        return self._launch(union_all([entries, counts]), "append", self._match)

    def result(self) -> DataFrame:
        matches = self._table("matches").read()
        entries = self._table("arrivals").read().filter(col("charted_at").isNotNull())
        unmatched = entries.join(matches, ["response_id", "chart_rank"], "left_anti")
        return matches.unionByName(unmatched).drop("response_id")

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals = self._table("arrivals")
        arrivals.append(batch_df.sortWithinPartitions("poll_id"), batch_id)
        new_df = arrivals.read([batch_id])
        min_poll_id, max_poll_id = new_df.agg(
            F.min("poll_id"), F.max("poll_id")
        ).first()
        prev_df = arrivals.read(
            [stored_id for stored_id in arrivals.batch_ids() if stored_id < batch_id]
        )
        prev_df = prev_df.filter(
            col("poll_id").between(lit(min_poll_id), lit(max_poll_id))
        )
        self._table("matches").append(
            self._pairs(new_df, new_df.union(prev_df)).union(
                self._pairs(prev_df, new_df)
            ),
            batch_id,
        )

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join the chart entries in ``left_df`` to the view counts in ``right_df``."""
        entries = left_df.filter(col("charted_at").isNotNull()).drop(
            "counted_at", "view_count"
        )
        counts = right_df.filter(col("counted_at").isNotNull()).select(
            "poll_id",
            "video_id",
            hour_start("counted_at").alias("hour"),
            "counted_at",
            "view_count",
        )
        # Adding the hour to the join key limits comparisons to rows close in time, even for very large polls.
        deadline = timestamp_micros(unix_micros("charted_at") + self.MAX_DELAY)
        hour_buckets = array_distinct(
            array(hour_start("charted_at"), hour_start(deadline))
        )
        return (
            entries.withColumn("hour", explode(hour_buckets))
            .join(counts, ["poll_id", "video_id", "hour"])
            .filter(
                micros_between("charted_at", "counted_at").between(0, self.MAX_DELAY)
            )
        )

    def _table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", self._SCHEMA)
