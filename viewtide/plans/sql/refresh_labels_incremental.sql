WITH earlier AS MATERIALIZED (
  SELECT * FROM video_statistics WHERE {{utc_instant(fetch_timestamp)}} < TIMESTAMP '2024-04-22'
), old_state AS (
  WITH video_statistics AS (SELECT * FROM earlier) SELECT * FROM ({{video_labels}})
)
SELECT n.*, o.will_trend AS old_will_trend, o.performance_bucket AS old_bucket,
       CASE WHEN o.video_id IS NULL THEN 'new'
            WHEN n.will_trend <> o.will_trend OR n.performance_bucket IS DISTINCT FROM o.performance_bucket
              THEN 'relabelled'
            WHEN n.peak_view_count IS DISTINCT FROM o.peak_view_count THEN 'peak_raised'
            ELSE 'same' END AS change_kind
FROM ({{video_labels}}) n LEFT JOIN old_state o ON o.video_id = n.video_id
