WITH sets AS (
  SELECT CAST(fetched_at AS DATE) AS chart_day, region, list(DISTINCT video_id) AS ids
  FROM ({{chart_entries}}) GROUP BY ALL
)
SELECT a.chart_day, a.region AS region_a, b.region AS region_b, len(a.ids) AS a_count, len(b.ids) AS b_count,
       len(list_intersect(a.ids, b.ids)) AS shared_count, shared_count / (a_count + b_count - shared_count) AS jaccard
FROM sets a JOIN sets b ON a.chart_day = b.chart_day AND a.region < b.region
