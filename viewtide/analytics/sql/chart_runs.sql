WITH islands AS (
  SELECT *, CAST(fetched_at AS DATE) AS chart_day,
         chart_day - CAST(dense_rank() OVER (PARTITION BY region, video_id ORDER BY chart_day) AS INT) AS island
  FROM ({{chart_entries}})
)
SELECT region, video_id, CAST(row_number() OVER (PARTITION BY region, video_id ORDER BY island) AS INT) AS run_number,
       min(chart_day) AS first_day, max(chart_day) AS last_day, CAST(count(DISTINCT chart_day) AS INT) AS run_days,
       min(chart_rank) AS best_rank, count(DISTINCT poll_id) AS poll_count
FROM islands
GROUP BY region, video_id, island
