SELECT * EXCLUDE (poll_id) FROM ({{flatten_counters}}) SEMI JOIN videos USING (video_id)
