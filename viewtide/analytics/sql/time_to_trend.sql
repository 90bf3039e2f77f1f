WITH debuts AS (
  SELECT region, video_id, min(fetched_at) AS entered_at,
         min(fetched_at) = min(min(fetched_at)) OVER (PARTITION BY region) AS is_censored
  FROM ({{chart_entries}})
  GROUP BY region, video_id
), known AS (
  SELECT video_id, category_id, published_at FROM videos
  UNION ALL
  (SELECT DISTINCT ON (video_id) video_id, category_id, published_at
   FROM ({{flatten_video_details}}) ANTI JOIN videos USING (video_id)
   ORDER BY poll_id, response_id, position)
), waits AS (
  SELECT region, coalesce(category_id, 'unknown') AS category_id, is_censored,
         (epoch_us(entered_at) - epoch_us({{utc_instant(published_at)}})) / 3600e6 AS wait
  FROM debuts JOIN known USING (video_id)
)
SELECT region, category_id, count(*) AS video_count, median(greatest(wait, 0)) AS median_hours,
       quantile_cont(greatest(wait, 0), 0.9) AS p90_hours, count(*) FILTER (is_censored) AS censored_count
FROM waits
WHERE wait IS NOT NULL
GROUP BY region, category_id
