"""Helpers for building synthetic test rows and collecting results."""

from datetime import UTC, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame

T0 = datetime(2024, 5, 1, tzinfo=UTC)

_response_ids = count(1)


def values(df: DataFrame, *columns: str) -> list:
    """Collect a DataFrame as sorted tuples, or as scalars if there is only one column. Nulls sort last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def video(video_id: str, **columns) -> dict:
    return {"video_id": video_id, "published_at": "2024-05-01", **columns}


def snapshot(video_id: str | None, hours: float, views: int | None) -> dict:
    return {
        "video_id": video_id,
        "fetch_timestamp": (T0 + timedelta(hours=hours)).isoformat(),
        "view_count": views,
    }


def marker(poll_id: int) -> dict:
    return {"poll_id": poll_id, "started_at": T0, "completed_at": T0}


def make_response(
    poll_id: int, items: list | None, hours: float = 0, **columns
) -> dict:
    fetched_at = T0 + timedelta(hours=hours)
    return {
        "response_id": next(_response_ids),
        "poll_id": poll_id,
        "fetched_at": fetched_at,
        "items": items,
        **columns,
    }


def chart(poll_id: int, video_ids, region: str = "US", **columns) -> dict:
    return make_response(
        poll_id, [{"id": video_id} for video_id in video_ids], region=region, **columns
    )


def counters(poll_id: int, views: dict[str, str | None], **columns) -> dict:
    return make_response(
        poll_id,
        [{"id": key, "statistics": {"viewCount": n}} for key, n in views.items()],
        **columns,
    )


def make_details_response(
    poll_id: int, video_ids, title: str = "A title", **columns
) -> dict:
    def make_item(video_id: str) -> dict:
        snippet = {
            "publishedAt": "2024-05-01T00:00:00Z",
            "channelId": f"channel of {video_id}",
            "title": title,
            "description": "",
            "channelTitle": "A channel",
            "thumbnails": {},
            "categoryId": "10",
            "liveBroadcastContent": "none",
        }
        return {
            "id": video_id,
            "snippet": snippet,
            "contentDetails": {
                "duration": "PT1M",
                "definition": "hd",
                "caption": "false",
                "licensedContent": True,
            },
            "status": {"license": "standard", "embeddable": True},
            "statistics": {},
        }

    return make_response(
        poll_id, [make_item(video_id) for video_id in video_ids], **columns
    )


def make_comments_response(
    poll_id: int, video_id: str, threads: list[tuple[str | None, int | None]], **columns
) -> dict:
    items = [
        {
            "snippet": {
                "totalReplyCount": reply_count,
                "topLevelComment": {"snippet": {"textOriginal": text}},
            }
        }
        for text, reply_count in threads
    ]
    return make_response(poll_id, items, video_id=video_id, **columns)
