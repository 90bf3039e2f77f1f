-- Every line of the daily export in the history's columns.
SELECT line_no, {{cell_text(video_id)}} AS video_id, {{cell_text(fetch_date)}} AS fetch_timestamp,
       {{cell_number(view_count)}} AS view_count, {{cell_number(like_count)}} AS like_count,
       {{cell_number(comment_count)}} AS comment_count
FROM legacy_daily
