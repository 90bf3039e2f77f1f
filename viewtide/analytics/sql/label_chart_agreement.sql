SELECT performance_bucket, count(DISTINCT r.video_id) AS video_count, count(DISTINCT e.video_id) AS charted_count,
       charted_count / video_count AS chart_rate, sum(51 - chart_rank) / charted_count AS mean_points
FROM ({{rated_videos}}) r LEFT JOIN ({{chart_entries}}) e ON e.video_id = r.video_id
GROUP BY performance_bucket
