SELECT video_id, poll_id, CAST(fetch_timestamp AS TIMESTAMP) AS fetched_at, view_count, like_count, comment_count
FROM ({{flatten_counters}})
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
