SELECT response_id, position, poll_id, item.id AS video_id,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS fetch_timestamp,
       coalesce(try_cast(item.statistics.viewCount AS BIGINT), 0) AS view_count,
       coalesce(try_cast(item.statistics.likeCount AS BIGINT), 0) AS like_count,
       coalesce(try_cast(item.statistics.commentCount AS BIGINT), 0) AS comment_count
FROM ({{feed_items(counter_responses)}})
ANTI JOIN (SELECT * FROM ({{validate_responses}}) WHERE feed = 'counters') USING (response_id, position)
