SELECT *, video_count / sum(video_count) OVER (PARTITION BY country) AS upload_share
FROM (
  SELECT coalesce(channel_country, 'unknown') AS country, CAST(isodow(t.published_at) AS INT) AS publish_weekday,
         CAST(hour(t.published_at) AS INT) AS publish_hour, count(*) AS video_count, avg(will_trend) AS trend_rate,
         avg(days_to_peak) AS mean_days_to_peak, median(peak_view_count) AS median_peak_views
  FROM ({{rated_videos}}) JOIN ({{video_timing}}) t USING (video_id)
  GROUP BY ALL
)
