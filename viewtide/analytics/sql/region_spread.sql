WITH debuts AS (
  SELECT DISTINCT ON (region, video_id) * FROM ({{chart_entries}}) ORDER BY poll_id, fetched_at
)
SELECT a.region AS from_region, b.region AS to_region, count(*) AS shared_videos,
       count(*) FILTER (a.poll_id < b.poll_id) AS led_videos,
       count(*) FILTER (a.poll_id = b.poll_id) AS same_poll_videos,
       median((epoch_us(b.fetched_at) - epoch_us(a.fetched_at)) / 3600e6) FILTER (a.poll_id < b.poll_id)
         AS median_lag_hours
FROM debuts a JOIN debuts b ON a.video_id = b.video_id AND a.region <> b.region
GROUP BY a.region, b.region
