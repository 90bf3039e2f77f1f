SELECT poll_id, video_id, fetch_timestamp, view_count, like_count, comment_count
FROM ({{flatten_counters}}) c
SEMI JOIN ({{applied_polls}}) USING (poll_id)
WHERE video_id IN (SELECT video_id FROM videos)
   OR EXISTS (SELECT 1 FROM ({{ingest_polls}}) a WHERE a.video_id = c.video_id AND a.poll_id < c.poll_id)
   OR EXISTS (SELECT 1 FROM ({{chart_entries}}) e WHERE e.video_id = c.video_id AND e.poll_id = c.poll_id)
