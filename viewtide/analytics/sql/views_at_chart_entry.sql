WITH pooled AS (
  SELECT video_id, fetched_at, max(view_count) AS view_count
  FROM (SELECT * FROM ({{readings}})
        UNION ALL SELECT video_id, CAST(fetch_timestamp AS TIMESTAMP), view_count FROM ({{flatten_counters}}))
  GROUP BY video_id, fetched_at
)
SELECT e.*, b.fetched_at AS before_at, b.view_count AS views_before, a.fetched_at AS after_at,
       a.view_count AS views_after, a.view_count - b.view_count AS view_gain
FROM (SELECT region, video_id, min(fetched_at) AS entered_at FROM ({{chart_entries}}) GROUP BY ALL) e
ASOF LEFT JOIN pooled b ON b.video_id = e.video_id AND b.fetched_at <= e.entered_at
ASOF LEFT JOIN pooled a ON a.video_id = e.video_id AND a.fetched_at >= e.entered_at + INTERVAL 24 HOUR
