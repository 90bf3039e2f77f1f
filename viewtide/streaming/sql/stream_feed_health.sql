WITH deliveries AS (
  SELECT 'charts' AS feed, response_id, fetched_at, error, len(items) AS n FROM chart_responses
  UNION ALL SELECT 'videos', response_id, fetched_at, error, len(items) FROM video_responses
  UNION ALL SELECT 'channels', response_id, fetched_at, error, len(items) FROM channel_responses
  UNION ALL SELECT 'comments', response_id, fetched_at, error, len(items) FROM comment_responses
  UNION ALL SELECT 'counters', response_id, fetched_at, error, len(items) FROM counter_responses
)
SELECT feed, date_trunc('hour', timezone('UTC', fetched_at)) AS hour_start,
       CAST(sum(copies) AS BIGINT) AS delivery_count, count(*) AS response_count, count(error) AS failed_count,
       count(*) FILTER (error IS NULL AND coalesce(n, 0) = 0) AS empty_count,
       CAST(coalesce(sum(n) FILTER (error IS NULL), 0) AS BIGINT) AS item_count,
       count(error) / count(*) AS failure_rate
FROM (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL)
GROUP BY feed, hour_start
