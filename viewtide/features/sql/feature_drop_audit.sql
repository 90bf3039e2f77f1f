WITH s AS ({{parsed_snapshots}}), v AS ({{video_timing}}), outcomes AS (
  SELECT 'video_statistics' AS table_name, s.video_id,
         CASE WHEN s.video_id IS NULL THEN 'no_video_id'
              WHEN v.video_id IS NULL THEN 'orphan'
              WHEN v.published_at IS NULL THEN 'bad_published_at'
              WHEN s.fetched_at IS NULL THEN 'bad_fetch_timestamp'
              ELSE 'kept' END AS outcome
  FROM s LEFT JOIN v ON s.video_id = v.video_id
  UNION ALL
  SELECT 'videos', v.video_id,
         CASE WHEN v.published_at IS NULL THEN 'bad_published_at'
              WHEN count(s.video_id) = 0 THEN 'never_observed'
              WHEN count(s.fetched_at) = 0 THEN 'no_valid_snapshot'
              ELSE 'kept' END
  FROM v LEFT JOIN s ON s.video_id = v.video_id
  GROUP BY v.video_id, v.published_at
)
SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT video_id) AS video_count
FROM outcomes
GROUP BY table_name, outcome
