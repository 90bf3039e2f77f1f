SELECT response_id, position AS chart_rank, poll_id, region, fetched_at, item.id AS video_id
FROM ({{feed_items(chart_responses)}})
WHERE region IN ('IN', 'US', 'GB', 'JP', 'BR') AND position <= 50
QUALIFY bool_and(item.id IS NOT NULL) OVER (PARTITION BY response_id)
