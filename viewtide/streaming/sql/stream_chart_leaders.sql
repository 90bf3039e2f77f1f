WITH windowed AS (
  SELECT *, time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
  FROM ({{chart_entries}})
)
SELECT window_start, region,
       CAST(row_number() OVER (PARTITION BY window_start, region ORDER BY sum(51 - chart_rank) DESC, video_id) AS INT)
         AS leader_rank,
       video_id, CAST(sum(51 - chart_rank) AS BIGINT) AS points, count(*) AS entry_count
FROM windowed
GROUP BY window_start, region, video_id
QUALIFY leader_rank <= 10
