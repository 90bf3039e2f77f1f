-- The snapshots that reach the feature table.
SELECT s.*, v.published_at,
       greatest(0, epoch_us(s.fetched_at) - epoch_us(v.published_at)) // 86400000000 AS days_since_published,
       s.view_count / (days_since_published + 1) AS views_per_day
FROM ({{parsed_snapshots}}) s JOIN ({{video_timing}}) v USING (video_id)
WHERE s.fetched_at IS NOT NULL AND v.published_at IS NOT NULL
