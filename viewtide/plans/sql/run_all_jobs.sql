-- Each nested level gives the table names to the store as the job before it left it.
WITH after_polls AS MATERIALIZED (
  SELECT * FROM video_statistics UNION ALL BY NAME SELECT * EXCLUDE (poll_id) FROM ({{ingest_poll_snapshots}})
), final_history AS MATERIALIZED (
  WITH video_statistics AS (SELECT * FROM after_polls)
  SELECT * FROM after_polls UNION ALL BY NAME SELECT * EXCLUDE (line_no) FROM ({{absent_legacy_snapshots}})
), final_catalogue AS MATERIALIZED (
  SELECT * FROM (
    SELECT *, 1 AS step FROM videos
    UNION ALL BY NAME SELECT * EXCLUDE (poll_id), 2 AS step FROM ({{ingest_polls}})
    UNION ALL BY NAME SELECT *, 3 AS step FROM ({{legacy_videos}})
  )
  QUALIFY step = min(step) OVER (PARTITION BY video_id)
)
SELECT * FROM (
  WITH videos AS (SELECT * FROM final_catalogue), video_statistics AS (SELECT * FROM final_history)
  SELECT video_id, ['stored', 'poll', 'legacy'][step] AS origin, snapshot_count, peak_view_count, days_to_peak,
         will_trend, performance_bucket, record
  FROM videos JOIN ({{video_labels}}) USING (video_id) JOIN ({{build_corpus}}) USING (video_id)
)
