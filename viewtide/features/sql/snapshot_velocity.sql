SELECT video_id, fetched_at AS fetch_timestamp, view_count, days_since_published, views_per_day
FROM ({{aged_snapshots}})
