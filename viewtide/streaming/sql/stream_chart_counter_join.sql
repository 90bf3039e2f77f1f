SELECT e.poll_id, region, chart_rank, e.video_id, fetched_at AS charted_at, counted_at, view_count
FROM ({{chart_entries}}) e
LEFT JOIN (SELECT *, CAST(fetch_timestamp AS TIMESTAMP) AS counted_at FROM ({{flatten_counters}})) c
  ON c.poll_id = e.poll_id AND c.video_id = e.video_id
 AND counted_at BETWEEN fetched_at AND fetched_at + INTERVAL 10 MINUTE
