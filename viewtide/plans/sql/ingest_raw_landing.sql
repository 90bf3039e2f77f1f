WITH {{landed_tables}}
SELECT video_id, a.poll_id AS added_poll_id, title, subscriber_count, avg_comment_sentiment, added_at,
       count(s.poll_id) AS new_snapshots, max(fetch_timestamp) AS last_fetch_timestamp,
       max(view_count) AS max_view_count
FROM ({{ingest_polls}}) a FULL JOIN ({{ingest_poll_snapshots}}) s USING (video_id)
GROUP BY ALL
