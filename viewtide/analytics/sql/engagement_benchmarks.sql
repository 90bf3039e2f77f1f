WITH latest AS (
  SELECT DISTINCT ON (video_id) * FROM ({{parsed_snapshots}}) WHERE fetched_at IS NOT NULL AND view_count > 0
  ORDER BY fetched_at DESC, view_count DESC, like_count DESC NULLS LAST, comment_count DESC NULLS LAST
), rates AS (
  SELECT video_id, unnest(['likes', 'comments']) AS measure, coalesce(category_id, 'unknown') AS category_id,
         view_count, unnest([like_count, comment_count]) / view_count AS rate
  FROM latest JOIN videos USING (video_id)
), centred AS (
  SELECT *, median(ln(rate)) OVER (PARTITION BY category_id, measure) AS centre FROM rates WHERE rate > 0
), spread AS (
  SELECT *, median(abs(ln(rate) - centre)) OVER (PARTITION BY category_id, measure) AS deviation FROM centred
)
SELECT video_id, measure, category_id, view_count, rate, exp(centre) AS typical_rate,
       CASE WHEN deviation >= 1e-9 THEN 0.6745 * (ln(rate) - centre) / deviation END AS score,
       CASE WHEN score > 3.5 THEN 'high' WHEN score < -3.5 THEN 'low' WHEN score IS NOT NULL THEN 'usual' END AS verdict
FROM spread
