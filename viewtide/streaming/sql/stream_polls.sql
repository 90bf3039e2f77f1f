SELECT video_id, a.poll_id AS added_poll_id, title, subscriber_count, avg_comment_sentiment,
       count(s.poll_id) AS new_snapshots, max(fetch_timestamp) AS last_fetch_timestamp
FROM ({{ingest_polls}}) a FULL JOIN ({{ingest_poll_snapshots}}) s USING (video_id)
GROUP BY ALL
