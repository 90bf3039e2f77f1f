WITH both_sides AS MATERIALIZED (
  SELECT *, false AS is_new FROM videos UNION ALL BY NAME SELECT *, true AS is_new FROM ({{ingest_polls}})
), derived AS MATERIALIZED (
  WITH videos AS (SELECT * FROM both_sides)
  SELECT video_id, duration_seconds, channel_age_days, title_length, tag_count
  FROM ({{video_timing}}) JOIN ({{clean_video_text}}) USING (video_id)
), numbers AS MATERIALIZED (
  SELECT is_new,
         unnest(['subscriber_count', 'channel_video_count', 'avg_comment_sentiment', 'comment_sentiment_std',
                 'avg_top_comment_replies', 'duration_seconds', 'channel_age_days', 'title_length', 'tag_count']) AS feature,
         unnest([subscriber_count, channel_video_count, avg_comment_sentiment, comment_sentiment_std,
                 avg_top_comment_replies, duration_seconds, channel_age_days, title_length, tag_count]) AS x
  FROM both_sides JOIN derived USING (video_id)
), edges AS (
  SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
  FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM numbers WHERE isfinite(x) AND NOT is_new GROUP BY feature)
), binned AS (
  SELECT is_new, feature,
         CASE WHEN isfinite(x) THEN CAST(coalesce(len([cut FOR cut IN cuts IF cut < x]), 0) AS VARCHAR) END AS bin
  FROM numbers LEFT JOIN edges USING (feature)
  UNION ALL
  SELECT is_new, unnest(['category_id', 'channel_country', 'license', 'live_broadcast_content']),
         unnest([category_id, channel_country, license, live_broadcast_content])
  FROM both_sides
), bins AS (
  SELECT feature, bin, count(*) FILTER (NOT is_new) AS n_stored, count(*) FILTER (is_new) AS n_new
  FROM binned GROUP BY ALL
), shares AS (
  SELECT *, (n_stored + 0.5) / sum(n_stored + 0.5) OVER (PARTITION BY feature) AS p,
         (n_new + 0.5) / sum(n_new + 0.5) OVER (PARTITION BY feature) AS q
  FROM bins
)
SELECT feature, max(if(bin IS NULL, n_stored, 0)) AS stored_missing, max(if(bin IS NULL, n_new, 0)) AS new_missing,
       count(*) AS bin_count, sum((q - p) * ln(q / p)) AS drift_score
FROM shares GROUP BY feature HAVING sum(n_stored) > 0 AND sum(n_new) > 0
