SELECT video_id, count(*) FILTER (in_catalogue) AS catalogue_rows, count(*) FILTER (NOT in_catalogue) AS snapshot_rows,
       max(view_count) AS max_view_count
FROM (
  SELECT video_id, false AS in_catalogue, view_count FROM video_statistics
  UNION ALL SELECT video_id, false, view_count FROM ({{ingest_poll_snapshots}})
  UNION ALL SELECT video_id, true, NULL FROM videos
  UNION ALL SELECT video_id, true, NULL FROM ({{ingest_polls}})
)
WHERE video_id IS NOT NULL
GROUP BY video_id
