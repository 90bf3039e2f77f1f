SELECT video_id, milestone, min(fetched_at) AS reached_at,
       greatest(0, epoch_us(min(fetched_at)) - epoch_us(published_at)) / 3600e6 AS hours_to_reach
FROM (SELECT *, CAST(unnest([10000, 100000, 1000000, 10000000]) AS BIGINT) AS milestone FROM ({{aged_snapshots}}))
WHERE view_count >= milestone
GROUP BY video_id, published_at, milestone
