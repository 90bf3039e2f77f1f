SELECT performance_bucket, days_since_published, count(*) AS video_count,
       avg(views / peak_view_count) AS mean_share, median(views / peak_view_count) AS median_share,
       median(views) AS median_views
FROM (SELECT video_id, days_since_published, max(view_count) AS views FROM ({{aged_snapshots}}) GROUP BY ALL)
JOIN ({{video_labels}}) USING (video_id)
WHERE views IS NOT NULL AND peak_view_count > 0
GROUP BY performance_bucket, days_since_published
