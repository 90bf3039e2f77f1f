SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INT) AS code,
       count(*) AS row_count, count(DISTINCT video_id) AS video_count
FROM (
  SELECT video_id, unnest(['license', 'live_broadcast_content']) AS column_name,
         unnest([license, live_broadcast_content]) AS level
  FROM ({{aged_snapshots}}) JOIN videos USING (video_id)
)
WHERE level IS NOT NULL
GROUP BY column_name, level
