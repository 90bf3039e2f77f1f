WITH daily AS MATERIALIZED (
  SELECT region, CAST(fetched_at AS DATE) AS chart_day, video_id, min(chart_rank) AS best_rank
  FROM ({{chart_entries}}) GROUP BY ALL
), carried AS (
  SELECT region, (SELECT min(n.chart_day) FROM daily n WHERE n.region = d.region AND n.chart_day > d.chart_day)
           AS chart_day,
         video_id, best_rank AS previous_rank
  FROM daily d
)
SELECT region, chart_day, video_id, best_rank, previous_rank,
       CASE WHEN best_rank IS NULL THEN 'exit'
            WHEN chart_day = min(chart_day) OVER (PARTITION BY region, video_id) THEN 'debut'
            WHEN previous_rank IS NULL THEN 'return'
            WHEN best_rank < previous_rank THEN 'up'
            WHEN best_rank > previous_rank THEN 'down'
            ELSE 'steady' END AS move,
       previous_rank - best_rank AS places_gained
FROM daily FULL JOIN carried USING (region, chart_day, video_id)
WHERE chart_day IS NOT NULL
