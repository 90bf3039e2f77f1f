WITH first_details AS (
  SELECT DISTINCT ON (video_id) * FROM ({{flatten_video_details}}) ORDER BY poll_id, response_id, position
), totals AS (
  SELECT region, CAST(date_trunc('week', e.fetched_at) AS DATE) AS week_start,
         coalesce(CASE WHEN v.video_id IS NULL THEN d.category_id ELSE v.category_id END, 'unknown') AS category_id,
         count(*) AS entry_count, count(DISTINCT e.video_id) AS video_count,
         CAST(sum(51 - chart_rank) AS BIGINT) AS points
  FROM ({{chart_entries}}) e
  LEFT JOIN videos v ON v.video_id = e.video_id
  LEFT JOIN first_details d ON d.video_id = e.video_id
  GROUP BY ALL
)
SELECT *, points / sum(points) OVER (PARTITION BY region, week_start) AS share FROM totals
