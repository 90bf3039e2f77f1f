WITH s AS MATERIALIZED (
  SELECT *, CAST(date_trunc('week', fetched_at) AS DATE) AS fetch_week FROM ({{aged_snapshots}})
), rebuilds AS MATERIALIZED (
  SELECT week_start, video_id, max(view_count) OVER (PARTITION BY week_start, video_id) AS peak
  FROM (SELECT DISTINCT fetch_week AS week_start FROM s) JOIN s ON fetch_week <= week_start
), thresholds AS (
  SELECT week_start, quantile_cont(peak, 0.75) AS trend_threshold FROM rebuilds GROUP BY week_start
), labelled AS (
  SELECT DISTINCT week_start, trend_threshold, video_id, coalesce(peak >= trend_threshold, false) AS trended
  FROM rebuilds JOIN thresholds USING (week_start)
)
SELECT week_start, trend_threshold, count(*) AS video_count, count(*) FILTER (trended) AS trending_count,
       count(*) FILTER (NOT trended AND will_trend = 1) AS later_gained,
       count(*) FILTER (trended AND will_trend = 0) AS later_lost
FROM labelled JOIN ({{video_labels}}) USING (video_id)
GROUP BY week_start, trend_threshold
