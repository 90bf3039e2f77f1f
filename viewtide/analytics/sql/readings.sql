-- The highest view count of each video and instant.
SELECT video_id, fetched_at, max(view_count) AS view_count
FROM ({{parsed_snapshots}})
WHERE video_id IS NOT NULL AND fetched_at IS NOT NULL AND view_count IS NOT NULL
GROUP BY video_id, fetched_at
