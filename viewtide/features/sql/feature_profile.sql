WITH names AS (
  SELECT ['subscriber_count', 'channel_video_count', 'avg_comment_sentiment', 'comment_sentiment_std',
          'avg_top_comment_replies', 'view_count', 'like_count', 'comment_count', 'duration_seconds',
          'days_since_published', 'channel_age_days', 'views_per_day', 'title_length', 'tag_count'] AS features
), cells AS (
  SELECT will_trend, unnest((SELECT features FROM names)) AS feature,
         unnest(CAST([subscriber_count, channel_video_count, avg_comment_sentiment, comment_sentiment_std,
                      avg_top_comment_replies, view_count, like_count, comment_count, duration_seconds,
                      days_since_published, channel_age_days, views_per_day, title_length, tag_count]
                     AS DOUBLE[])) AS x
  FROM ({{build_features}})
)
SELECT feature, count(will_trend) - count(x) AS null_count, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, stddev_pop(x) AS std_value,
       CASE WHEN min(x) < max(x) AND count(DISTINCT will_trend) FILTER (x IS NOT NULL) > 1
            THEN corr(x, will_trend) END AS trend_correlation
FROM (SELECT unnest(features) AS feature FROM names) LEFT JOIN cells USING (feature)
GROUP BY feature
