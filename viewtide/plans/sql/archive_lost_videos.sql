WITH history AS (
  SELECT video_id, max({{utc_instant(fetch_timestamp)}}) AS seen, count(*) AS n
  FROM video_statistics WHERE video_id IS NOT NULL GROUP BY video_id),
catalogue AS (SELECT video_id, {{utc_instant(added_at)}} AS added, true AS is_listed FROM videos),
placed AS (
  SELECT video_id, greatest(seen, added) AS last_seen, coalesce(n, 0) AS n,
         CASE WHEN is_listed IS NULL THEN 'orphan' WHEN last_seen < '2024-03-30' THEN 'archive' ELSE 'store' END AS place
  FROM catalogue FULL JOIN history USING (video_id))
SELECT video_id, place, last_seen, if(place = 'archive', 0, n) AS stored_snapshots,
       if(place = 'archive', n, 0) AS archived_snapshots
FROM placed
