WITH edges AS MATERIALIZED ({{label_thresholds}}), peaks AS (
  SELECT video_id, count(*) AS snapshot_count, max(view_count) AS peak_view_count,
         first(days_since_published ORDER BY view_count DESC, fetched_at)
           FILTER (view_count IS NOT NULL) AS days_to_peak
  FROM ({{aged_snapshots}})
  GROUP BY video_id
)
SELECT *,
       CAST(coalesce(peak_view_count >= (SELECT edge FROM edges WHERE "percent" = 75), false) AS BIGINT)
         AS will_trend,
       CASE WHEN peak_view_count <= (SELECT edge FROM edges WHERE "percent" = 50) THEN 'Standard'
            WHEN peak_view_count <= (SELECT edge FROM edges WHERE "percent" = 75) THEN 'Popular'
            WHEN peak_view_count <= (SELECT edge FROM edges WHERE "percent" = 90) THEN 'High-Performing'
            WHEN peak_view_count IS NOT NULL THEN 'Viral' END AS performance_bucket
FROM peaks
