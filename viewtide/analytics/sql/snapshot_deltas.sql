SELECT *, view_gain * 3600e0 / gap_seconds AS views_per_hour
FROM (
  SELECT *, (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 1e6 AS gap_seconds,
         view_count - lag(view_count) OVER w AS view_gain
  FROM ({{readings}})
  WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at)
)
