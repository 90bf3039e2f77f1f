WITH r AS MATERIALIZED (
  SELECT *, lag(view_count) OVER w AS previous_count, lead(view_count) OVER w AS next_count
  FROM ({{readings}})
  WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at)
)
SELECT video_id, fetched_at, view_count, previous_count,
       (SELECT min(later.fetched_at) FROM r later
        WHERE later.video_id = fall.video_id AND later.fetched_at > fall.fetched_at
          AND later.view_count >= fall.previous_count) AS recovered_at,
       CASE WHEN view_count = 0 THEN 'zeroed' WHEN next_count >= previous_count THEN 'dip' ELSE 'correction' END AS kind
FROM r fall
WHERE view_count < previous_count
