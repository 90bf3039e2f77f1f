"""Small synthetic input tables with many ties, nulls, boundary values and malformed values.

Values are sampled from small pools so that edge cases that are rare in real data occur frequently.
Keys are skewed: one video has a third of the snapshots, and one channel has a third of the videos.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from viewtide.schemas import TABLES

START = datetime(2024, 4, 1, tzinfo=UTC)

INVALID_TIMESTAMPS = [
    None,
    "",
    "junk",
    "10:00:00",
    "2024",
    "2024-02-30",
    "2024-04-01T24:00:00",
    "2024-04-01T10:00",
    " 2024-04-01",
    "2024-04-01\n",
    "2024-04-01Z",
    "2024-4-1",
    "2024-04-01T10:00:00+18:01",
    "2024-04-01T10:00:00.1234567",
    "2024-04-01T10:00:60",
    "2024-04-01t10:00:00",
    "2024-04-01T10:00:00+0530",
    "2024-04-01T10:00:00+05:60",
]
DURATIONS = [
    None,
    "",
    "PT",
    "PT1M",
    "PT1M1S",
    "PT20M",
    "PT20M1S",
    "PT1.5S",
    "PT1M1M",
    "PT2H",
    "P1DT2H",
    "pt5s",
    "4:13",
    "253.9",
    "-3.7",
    "1e3",
    " 45 ",
    "+7.",
    ".5",
    "5d",
    "nan",
    "inf",
    "1e400",
    "1e-400",
    "PT99999999999999999999S",
]
COUNTERS = [None, "0", "7", " 42 ", "+5", "-1", "10000", "20000", "5000000000"]
INVALID_COUNTERS = ["", "1,204", "12.0", "\t5", "5\n", "1234567890123456789", "٣"]
CSV_NUMBER_STRINGS = [
    *COUNTERS,
    *INVALID_COUNTERS,
    "12.00",
    "12.7",
    "12.",
    "NA",
    "hidden",
    "1e3",
]
VIEWS = [
    None,
    -5,
    0,
    1,
    9_999,
    10_000,
    10_000,
    19_999,
    20_000,
    40_000,
    100_000,
    1_000_000,
    5_000_000_000,
]
TAGS = [
    "pop",
    "Pop",
    " pop ",
    "hip hop",
    "rock",
    "jazz",
    "news",
    "live",
    "",
    " ",
    "é",
    "東京",
    "😀",
    "～",
    "a\tb",
]
WORDS = [
    "Hello,",
    "world",
    "WORLD",
    "10",
    "Café",
    "東京",
    "a|b",
    "\u0130",
    "\u212a",
    '"quoted"',
    "back\\",
    "#1",
    "NA",
]
WHITESPACE_SAMPLES = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    "\u3000",
    "\x1c",
    "\u200b",
    "\u2028",
]
LEXICON = {
    "good": (1.9, "word"),
    "bad": (-1.9, "word"),
    "meh": (0.0, "word"),
    "😍": (2.7, "word"),
    "ótimo": (1.8, "word"),
    "very": (0.3, "booster"),
    "barely": (-0.2, "booster"),
    "not": (9.0, "negator"),
    "isn't": (0.0, "negator"),
}
COMMENT_WORDS = [
    *LEXICON,
    "GOOD",
    "BAD!!",
    "(good)",
    "ÓTIMO",
    "but",
    "BUT,",
    "the",
    "...",
    "!",
    "go-od",
    "Not",
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseTableGenerator(random.Random):
    """Generates edge-case input tables, deterministically for a given seed."""

    def tables(self) -> dict[str, list[dict]]:
        feeds = {
            "chart_responses": self.responses(120, self.chart),
            "video_responses": self.responses(
                40, lambda: {"items": self.several(self.video_item, 25)}
            ),
            "channel_responses": self.responses(
                40, lambda: {"items": self.several(self.channel_item, 8)}
            ),
            "comment_responses": self.responses(400, self.comment_page),
            "counter_responses": self.responses(
                60, lambda: {"items": self.several(self.counter_item, 30)}
            ),
        }
        return feeds | {
            "videos": [self.video(f"v{i}") for i in range(60)],
            "video_statistics": self.with_copies(
                [self.snapshot() for _ in range(1500)]
            ),
            "poll_markers": [
                {"poll_id": poll_id, "started_at": START, "completed_at": START}
                for poll_id in range(-2, 18)
            ],
            "landing_lines": self.landing_lines(feeds),
            "legacy_master": self.numbered([self.master_line() for _ in range(80)]),
            "legacy_daily": self.numbered(
                self.with_copies([self.daily_line() for _ in range(400)])
            ),
            "sentiment_lexicon": [
                {"token": t, "valence": v, "kind": kind}
                for t, (v, kind) in LEXICON.items()
            ],
        }

    def mostly(self, default, alternatives=(None,), rate=0.1):
        return self.choice(alternatives) if self.random() < rate else default

    def several(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def numbered(self, rows: list[dict]) -> list[dict]:
        return [
            row | {"line_no": line_no}
            for row, line_no in zip(rows, self.sample(range(10_000), len(rows)))
        ]

    def video_id(self) -> str:
        return self.mostly(
            self.mostly(f"v{self.randint(3, 75)}", ["v10"], rate=1 / 3),
            ["V10", "v10 ", ""],
            0.02,
        )

    def channel_id(self) -> str:
        return self.mostly(f"c{self.randint(1, 12)}", ["c0"], rate=1 / 3)

    def instant(self, days: int) -> datetime:
        jitter_us = self.mostly(
            0, [-1, 1, 500_000, 600_000_000, 600_000_001, 3_600_000_000], rate=0.5
        )
        return START + timedelta(
            hours=6 * self.randrange(4 * days), microseconds=jitter_us
        )

    def time_text(self, days: int) -> str | None:
        utc_time = self.instant(days)
        naive_time = utc_time.replace(tzinfo=None)
        local_time = utc_time.astimezone(
            timezone(timedelta(minutes=self.choice([330, -180, 1080])))
        )
        timestamp_strings = [
            naive_time.isoformat(),
            f"{naive_time}Z",
            local_time.isoformat(),
            str(utc_time.date()),
        ]
        return self.mostly(self.choice(timestamp_strings), INVALID_TIMESTAMPS)

    def text(self, vocabulary: list[str] = WORDS, max_words: int = 6) -> str:
        return "".join(
            self.several(
                lambda: self.choice(WHITESPACE_SAMPLES) + self.choice(vocabulary),
                max_words,
            )
        )

    def video(self, video_id: str) -> dict:
        metric_values = [0.0, 0.0, -0.0, 0.25, -0.5, 1.5, float("nan")]
        row = {
            "published_at": self.time_text(16),
            "channel_id": self.channel_id(),
            "title": self.text(),
            "description": self.text(),
            "channel_title": self.choice(["", "One"]),
            "subscriber_count": self.choice(VIEWS),
            "channel_published_at": self.time_text(16),
            "channel_country": self.choice(["US", "JP", "unknown", ""]),
            "channel_video_count": self.randint(0, 3),
            "channel_keywords": self.text(),
            "avg_comment_sentiment": self.choice(metric_values),
            "comment_sentiment_std": self.choice(metric_values),
            "avg_top_comment_replies": self.choice(metric_values),
            "tags": self.mostly(
                "|".join(self.several(lambda: self.choice(TAGS), 9)),
                ["x|y|z|pop"],
                rate=0.2,
            ),
            "category_id": self.choice(["1", "10", "unknown", ""]),
            "topic_categories": self.choice(
                ["", "x/Music|y/Music", "Music|a/b/Film", "x/|/", "x/music"]
            ),
            "license": self.choice(["standard", "Standard", "", "é"]),
            "live_broadcast_content": self.choice(["none", "live", "live "]),
            "is_embeddable": self.random() < 0.5,
            "favorite_count": 1,
            "duration": self.choice(DURATIONS),
            "added_at": self.time_text(25),
        }
        return {name: self.mostly(value) for name, value in row.items()} | {
            "video_id": video_id
        }

    def snapshot(self) -> dict:
        video_id = self.video_id()
        views = self.mostly(
            self.choice(VIEWS[: 1 + sum(video_id.encode()) % 14]), range(300), rate=0.05
        )
        return {
            "video_id": self.mostly(video_id, rate=0.02),
            "fetch_timestamp": "junk" if video_id == "v3" else self.time_text(35),
            "view_count": None if video_id == "v4" else views,
            "like_count": self.mostly(self.randint(0, 2)),
            "comment_count": self.mostly(0),
        }

    def responses(self, count: int, make_body) -> list[dict]:
        rows = []
        for response_id in self.sample(range(10_000), count):
            poll_id = self.randint(-1, 19)
            fetched_at = START + timedelta(
                days=poll_id,
                microseconds=self.choice([-1, 0, 600_000_000, 600_000_001]),
            )
            body = make_body()
            rows.append(
                body
                | {
                    "response_id": response_id,
                    "poll_id": poll_id,
                    "fetched_at": self.mostly(fetched_at, [self.instant(30)], rate=0.2),
                    "error": self.mostly(None, ["", "quota"], rate=0.03),
                    "items": self.mostly(body["items"], rate=0.03),
                }
            )
        return self.with_copies(rows)

    def chart(self) -> dict:
        items = self.several(
            lambda: self.mostly({"id": self.video_id()}, [None, {}], 0.004),
            self.choice([8, 70]),
        )
        return {
            "region": self.mostly(
                self.choice(["IN", "US", "GB", "JP", "BR"]), [None, "us", "DE"]
            ),
            "items": items,
        }

    def counters(self, *names: str) -> dict | None:
        counters = {
            name: self.mostly(self.choice(COUNTERS), INVALID_COUNTERS, 0.0005)
            for name in names
        }
        return self.mostly(counters, rate=0.001)

    def topics(self) -> dict | None:
        return self.mostly(
            {
                "topicCategories": self.mostly(
                    self.several(lambda: self.mostly("x/Music"), 2)
                )
            }
        )

    def video_item(self) -> dict | None:
        snippet = {
            "publishedAt": self.time_text(16) or "",
            "channelId": self.channel_id(),
            "title": self.mostly(self.text(), rate=0.002),
            "description": self.text(),
            "channelTitle": "One",
            "thumbnails": {"high": self.mostly({"url": self.mostly("picture")})},
            "tags": self.mostly(
                self.several(lambda: self.mostly(self.choice(TAGS)), 4)
            ),
            "categoryId": self.choice(["1", "10", "99"]),
            "liveBroadcastContent": "none",
            "defaultLanguage": self.mostly("en"),
        }
        item = {
            "id": self.video_id(),
            "snippet": snippet,
            "contentDetails": {
                "duration": "PT1M",
                "definition": "hd",
                "caption": "false",
                "licensedContent": False,
            },
            "status": {
                "license": "standard",
                "embeddable": True,
                "madeForKids": self.choice([None, True, False]),
            },
            "topicDetails": self.topics(),
            "statistics": self.counters("favoriteCount"),
        }
        return self.mostly(item, rate=0.001)

    def channel_item(self) -> dict:
        return {
            "id": self.channel_id(),
            "statistics": self.mostly(
                {"subscriberCount": "7"},
                [self.counters("subscriberCount", "videoCount")],
                0.3,
            ),
            "snippet": {
                "publishedAt": self.time_text(16),
                "country": self.mostly("US"),
            },
            "brandingSettings": self.mostly(
                {"channel": self.mostly({"keywords": self.mostly("music")})}
            ),
            "topicDetails": self.topics(),
        }

    def comment_page(self) -> dict:
        def make_comment_thread() -> dict | None:
            comment = {
                "snippet": {
                    "textOriginal": self.mostly(self.text(COMMENT_WORDS, 12), rate=0.01)
                }
            }
            snippet = {
                "totalReplyCount": self.choice([None, 0, 0, 0, 1, 3]),
                "topLevelComment": comment,
            }
            return self.mostly({"snippet": snippet}, rate=0.005)

        return {
            "video_id": f"v{self.randint(58, 75)}",
            "items": self.several(make_comment_thread, 24),
        }

    def counter_item(self) -> dict:
        return {
            "id": self.video_id(),
            "statistics": self.counters("viewCount", "likeCount", "commentCount"),
        }

    def landing_lines(self, feeds: dict[str, list[dict]]) -> list[dict]:
        lines = []
        for feed, responses in zip(
            ["charts", "videos", "channels", "comments", "counters"], feeds.values()
        ):
            for response in responses[:30]:
                poll_id = self.mostly(
                    response["poll_id"], [None, "7", 7.5, True, 2**70]
                )
                body = response | {"poll_id": poll_id, "fetched_at": self.time_text(3)}
                line = json.dumps(body, ensure_ascii=self.random() < 0.5)
                # Simulate corrupt records left by interrupted or duplicated writes.
                corrupt_lines = [
                    line[:-1],
                    line[:40],
                    f"{line}{line}",
                    f"{line},{line}",
                    f"{line}]",
                    f"[{line}]",
                    "",
                    "null",
                ]
                feed_name = self.mostly(feed, ["Charts"], rate=0.03)
                lines.append(
                    {
                        "feed": feed_name,
                        "raw_line": self.mostly(line, corrupt_lines, rate=0.25),
                    }
                )
        return [
            line | {"line_id": line_id}
            for line_id, line in enumerate(self.with_copies(lines))
        ]

    def cells(self, **fields: str | None) -> dict:
        return {
            name: self.mostly(value, [None, "", "NA", "#N/A", "nan", "na"])
            for name, value in fields.items()
        }

    def master_line(self) -> dict:
        return self.cells(
            video_id=self.mostly(self.video_id(), ["old1", "old2", "#NAME?"], rate=0.2),
            title=self.text(),
            channel_id=self.channel_id(),
            channel_title=self.text(),
            video_published_at=self.time_text(16),
            category_id="10",
            tags="pop|rock",
            duration_seconds=self.choice(DURATIONS),
            subscriber_count=self.choice(CSV_NUMBER_STRINGS),
        )

    def daily_line(self) -> dict:
        counts = {
            name: self.choice(CSV_NUMBER_STRINGS)
            for name in ("view_count", "like_count", "comment_count")
        }
        return self.cells(
            video_id=self.mostly(self.video_id(), ["old1"]),
            fetch_date=self.time_text(35),
            **counts,
        )
