SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS rows_in,
       count(DISTINCT (video_id, fetched_at, view_count, like_count, comment_count)) AS rows_kept,
       count(DISTINCT video_id) AS video_count, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM ({{parsed_snapshots}})
WHERE video_id IS NOT NULL AND fetched_at IS NOT NULL
GROUP BY fetch_day
