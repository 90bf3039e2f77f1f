WITH threads AS (
  SELECT response_id, CAST(round(score * 10000) AS BIGINT) AS units,
         coalesce(item.snippet.totalReplyCount, 0) AS replies
  FROM ({{feed_items(comment_responses)}}) LEFT JOIN ({{score_comment_sentiment}}) USING (response_id, position)
  WHERE position <= 20
), metrics AS (
  SELECT response_id, count(*) AS n,
         round_even(sum(units) / n, 0) / 10000 AS mean,
         round_even(sqrt(n * sum(units * units) - sum(units) * sum(units)) / n, 0) / 10000 AS spread,
         round_even(sum(replies) * 100 / n, 0) / 100 AS mean_replies
  FROM threads
  GROUP BY response_id
  HAVING count(units) = count(*)
)
SELECT DISTINCT response_id, poll_id, video_id, coalesce(n, 0) AS thread_count,
       coalesce(mean, 0) AS avg_comment_sentiment, coalesce(spread, 0) AS comment_sentiment_std,
       coalesce(mean_replies, 0) AS avg_top_comment_replies
FROM comment_responses LEFT JOIN metrics USING (response_id)
