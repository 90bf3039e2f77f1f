SELECT v.video_id,
       arg_max(view_count, fetched_at) FILTER (fetched_at <= published_at + INTERVAL 24 HOUR) AS views_24h,
       arg_max(view_count, fetched_at) FILTER (fetched_at <= published_at + INTERVAL 48 HOUR) AS views_48h,
       arg_max(view_count, fetched_at) AS views_168h,
       count(fetched_at) AS reading_count
FROM ({{video_timing}}) v
LEFT JOIN ({{readings}}) r
  ON r.video_id = v.video_id AND fetched_at BETWEEN published_at AND published_at + INTERVAL 168 HOUR
WHERE published_at IS NOT NULL
GROUP BY v.video_id
