SELECT video_id, snapshot_count, peak_view_count,
       min(fetched_at) FILTER (view_count = peak_view_count) AS peak_at, days_to_peak
FROM ({{video_labels}}) JOIN ({{aged_snapshots}}) USING (video_id)
GROUP BY video_id, snapshot_count, peak_view_count, days_to_peak
