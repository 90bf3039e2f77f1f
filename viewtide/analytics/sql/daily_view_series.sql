WITH closes AS (
  SELECT video_id, CAST(fetched_at AS DATE) AS close_day, arg_max(view_count, fetched_at) AS view_count, count(*) AS n
  FROM ({{readings}}) GROUP BY ALL
), calendar AS (
  SELECT video_id, CAST(unnest(generate_series(min(close_day), max(close_day), INTERVAL 1 DAY)) AS DATE) AS fetch_day
  FROM closes GROUP BY video_id
)
SELECT d.video_id, fetch_day, view_count, CASE WHEN close_day = fetch_day THEN n ELSE 0 END AS reading_count,
       view_count - lag(view_count) OVER (PARTITION BY d.video_id ORDER BY fetch_day) AS view_gain
FROM calendar d ASOF JOIN closes c ON d.video_id = c.video_id AND fetch_day >= close_day
