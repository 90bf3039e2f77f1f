WITH tracked AS (
  SELECT video_id, CAST({{utc_instant(added_at)}} AS DATE) AS since FROM videos
), observed AS MATERIALIZED (
  SELECT DISTINCT video_id, CAST(fetched_at AS DATE) AS fetch_day, true AS seen
  FROM ({{parsed_snapshots}}) JOIN tracked USING (video_id)
  WHERE fetch_day >= since
), calendar AS (
  SELECT CAST(unnest(generate_series(min(fetch_day), max(fetch_day), INTERVAL 1 DAY)) AS DATE) AS fetch_day
  FROM observed
), video_days AS (
  SELECT fetch_day, seen, since <= fetch_day - 6 AND count(seen) OVER week = 0 AS stale
  FROM (SELECT * FROM calendar JOIN tracked ON since <= fetch_day) LEFT JOIN observed USING (video_id, fetch_day)
  WINDOW week AS (PARTITION BY video_id ORDER BY fetch_day ROWS 6 PRECEDING)
)
SELECT fetch_day, count(*) AS tracked_count, count(seen) AS observed_count, count(seen) / count(*) AS coverage,
       count(*) FILTER (stale) AS stale_count
FROM video_days
GROUP BY fetch_day
