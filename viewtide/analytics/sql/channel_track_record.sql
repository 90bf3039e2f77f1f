WITH uploads AS (
  SELECT video_id, channel_id, t.published_at
  FROM videos JOIN ({{video_timing}}) t USING (video_id)
  WHERE channel_id IS NOT NULL AND t.published_at IS NOT NULL
), evidence AS (
  SELECT s.*, channel_id FROM ({{aged_snapshots}}) s JOIN uploads USING (video_id)
  WHERE view_count IS NOT NULL AND fetched_at >= s.published_at
), known_peaks AS (
  SELECT u.video_id, max(view_count) AS peak
  FROM uploads u JOIN evidence e ON e.channel_id = u.channel_id AND e.fetched_at < u.published_at
  GROUP BY u.video_id, e.video_id
)
SELECT video_id, channel_id, count(peak) AS prior_videos, max(peak) AS prior_best_views, avg(peak) AS prior_mean_views
FROM uploads LEFT JOIN known_peaks USING (video_id)
GROUP BY video_id, channel_id
