WITH closes AS (
  SELECT video_id, CAST(fetched_at AS DATE) AS fetch_day, arg_max(view_count, fetched_at) AS view_count
  FROM ({{readings}}) GROUP BY ALL
), gains AS (
  SELECT today.*, today.view_count - eve.view_count AS view_gain
  FROM closes today JOIN closes eve ON eve.video_id = today.video_id AND eve.fetch_day = today.fetch_day - 1
)
SELECT fetch_day, category_id,
       CAST(row_number() OVER (PARTITION BY fetch_day, category_id ORDER BY view_gain DESC, video_id) AS INT)
         AS gain_rank,
       video_id, view_gain, view_count
FROM gains JOIN videos USING (video_id)
WHERE view_gain > 0 AND category_id IS NOT NULL
QUALIFY gain_rank <= 10
