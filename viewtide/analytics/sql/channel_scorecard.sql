SELECT channel_id, count(*) AS video_count, CAST(sum(peak_view_count) AS BIGINT) AS total_peak_views,
       median(peak_view_count) AS median_peak_views, avg(will_trend) AS trend_rate,
       count(*) FILTER (performance_bucket = 'Viral') AS viral_count,
       first(video_id ORDER BY peak_view_count DESC, video_id) AS best_video_id,
       rank() OVER (ORDER BY sum(peak_view_count) DESC) AS channel_rank
FROM ({{rated_videos}})
WHERE channel_id IS NOT NULL
GROUP BY channel_id
