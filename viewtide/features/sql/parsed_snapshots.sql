-- Every snapshot, with fetched_at null where its time is invalid.
SELECT video_id, {{utc_instant(fetch_timestamp)}} AS fetched_at, view_count, like_count, comment_count
FROM video_statistics
