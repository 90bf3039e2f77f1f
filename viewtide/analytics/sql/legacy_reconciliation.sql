WITH legacy AS (
  SELECT video_id, CAST({{utc_instant(fetch_timestamp)}} AS DATE) AS fetch_day, max(view_count) AS legacy_views
  FROM ({{legacy_snapshots}})
  WHERE video_id IS NOT NULL AND fetch_day IS NOT NULL AND view_count IS NOT NULL
  GROUP BY ALL
), history AS (
  SELECT video_id, CAST(fetched_at AS DATE) AS fetch_day, max(view_count) AS stored_views
  FROM ({{readings}}) GROUP BY ALL
)
SELECT video_id, fetch_day, legacy_views, stored_views, legacy_views - stored_views AS difference,
       CASE WHEN stored_views IS NULL THEN 'legacy_only' WHEN legacy_views IS NULL THEN 'stored_only'
            WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM (SELECT * FROM legacy SEMI JOIN history USING (video_id))
FULL JOIN (SELECT * FROM history SEMI JOIN legacy USING (video_id)) USING (video_id, fetch_day)
