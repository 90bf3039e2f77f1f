-- The videos that have a peak, with their labels and catalogue columns.
SELECT * FROM ({{video_labels}}) JOIN videos USING (video_id) WHERE peak_view_count IS NOT NULL
