WITH gaps AS (
  SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY video_id ORDER BY fetched_at) + INTERVAL 24 HOUR AS is_gap
  FROM ({{chart_entries}})
)
SELECT video_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS entry_count,
       CAST(count(DISTINCT region) AS INT) AS region_count, min(chart_rank) AS best_rank
FROM (SELECT *, count(*) FILTER (is_gap) OVER (PARTITION BY video_id ORDER BY fetched_at) AS spell FROM gaps)
GROUP BY video_id, spell
