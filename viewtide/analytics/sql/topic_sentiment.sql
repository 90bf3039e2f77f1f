WITH topics AS (
  SELECT *, unnest(list_distinct([string_split(url, '/')[-1] FOR url IN string_split(topic_categories, '|')])) AS topic,
         isfinite(avg_comment_sentiment) AND isfinite(comment_sentiment_std) AND isfinite(avg_top_comment_replies)
         AND (avg_comment_sentiment <> 0 OR comment_sentiment_std <> 0 OR avg_top_comment_replies <> 0) AS scored
  FROM ({{rated_videos}})
)
SELECT topic, performance_bucket, count(*) AS video_count, count(*) FILTER (scored) AS scored_count,
       avg(avg_comment_sentiment) FILTER (scored) AS mean_sentiment,
       avg(comment_sentiment_std) FILTER (scored) AS mean_spread,
       avg(avg_top_comment_replies) FILTER (scored) AS mean_replies
FROM topics
WHERE topic <> ''
GROUP BY topic, performance_bucket
