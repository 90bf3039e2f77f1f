WITH facts AS (
  SELECT category_id, channel_country, peak_view_count, will_trend, likes,
         CASE WHEN duration_seconds <= 0 THEN 'unknown' WHEN duration_seconds <= 60 THEN 'short'
              WHEN duration_seconds <= 1200 THEN 'medium' ELSE 'long' END AS length_band
  FROM ({{rated_videos}})
  JOIN ({{video_timing}}) USING (video_id)
  JOIN (SELECT video_id, coalesce(max(like_count), 0) AS likes FROM ({{aged_snapshots}}) GROUP BY ALL) USING (video_id)
)
SELECT CAST(grouping(category_id, channel_country, length_band) AS INT) AS rolled_up,
       category_id, channel_country, length_band, count(*) AS video_count,
       CAST(sum(peak_view_count) AS BIGINT) AS total_peak_views, avg(will_trend) AS trend_rate,
       sum(likes) / nullif(sum(peak_view_count), 0) AS likes_per_view
FROM facts
GROUP BY CUBE (category_id, channel_country, length_band)
HAVING count(*) > 0
