WITH rated AS MATERIALIZED ({{rated_videos}})
SELECT tag, count(*) AS video_count, count(DISTINCT channel_id) AS channel_count,
       median(peak_view_count) AS median_peak_views, avg(will_trend) AS trend_rate,
       avg(will_trend) / (SELECT avg(will_trend) FROM rated) AS lift
FROM rated JOIN ({{tag_uses}}) USING (video_id)
GROUP BY tag
HAVING count(*) >= 5
