-- The exported snapshots that a merge inserts.
SELECT * EXCLUDE (fetched_at)
FROM (SELECT *, {{utc_instant(fetch_timestamp)}} AS fetched_at FROM ({{legacy_snapshots}}))
ANTI JOIN ({{parsed_snapshots}}) USING (video_id, fetched_at)
WHERE video_id IS NOT NULL AND fetched_at IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY video_id, fetched_at)
