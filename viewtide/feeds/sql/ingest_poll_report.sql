WITH added AS MATERIALIZED ({{ingest_polls}}), snapshots AS MATERIALIZED ({{ingest_poll_snapshots}}), polls AS (
  SELECT poll_id FROM poll_markers UNION SELECT poll_id FROM chart_responses
  UNION SELECT poll_id FROM video_responses UNION SELECT poll_id FROM channel_responses
  UNION SELECT poll_id FROM comment_responses UNION SELECT poll_id FROM counter_responses
), entries AS (
  SELECT *, video_id NOT IN (SELECT video_id FROM videos)
            AND NOT EXISTS (SELECT 1 FROM added a WHERE a.video_id = e.video_id AND a.poll_id < e.poll_id) AS is_new
  FROM ({{chart_entries}}) e
), counts AS (
  SELECT p.poll_id,
         (SELECT count(*) FROM videos) + (SELECT count(*) FROM added a WHERE a.poll_id < p.poll_id) AS known_count,
         count(DISTINCT video_id) AS trending_count,
         count(DISTINCT video_id) FILTER (region = 'IN') AS in_count,
         count(DISTINCT video_id) FILTER (region = 'US') AS us_count,
         count(DISTINCT video_id) FILTER (region = 'GB') AS gb_count,
         count(DISTINCT video_id) FILTER (region = 'JP') AS jp_count,
         count(DISTINCT video_id) FILTER (region = 'BR') AS br_count,
         count(DISTINCT video_id) FILTER (is_new) AS new_count,
         (SELECT count(*) FROM added a WHERE a.poll_id = p.poll_id) AS videos_saved,
         (SELECT count(*) FROM snapshots s WHERE s.poll_id = p.poll_id) AS snapshots_saved
  FROM ({{applied_polls}}) p LEFT JOIN entries USING (poll_id)
  GROUP BY p.poll_id
)
SELECT poll_id,
       CASE WHEN poll_id NOT IN (SELECT poll_id FROM poll_markers) THEN 'unfinished'
            WHEN known_count IS NULL THEN 'aborted' ELSE 'applied' END AS status,
       known_count, trending_count, in_count, us_count, gb_count, jp_count, br_count, new_count,
       known_count + new_count AS tracked_count, videos_saved, snapshots_saved
FROM polls LEFT JOIN counts USING (poll_id)
