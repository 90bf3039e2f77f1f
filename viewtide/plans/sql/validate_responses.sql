WITH failures AS (
  SELECT 'charts' AS feed, response_id, poll_id FROM chart_responses WHERE error IS NOT NULL
  UNION SELECT 'videos', response_id, poll_id FROM video_responses WHERE error IS NOT NULL
  UNION SELECT 'channels', response_id, poll_id FROM channel_responses WHERE error IS NOT NULL
  UNION SELECT 'comments', response_id, poll_id FROM comment_responses WHERE error IS NOT NULL
  UNION SELECT 'counters', response_id, poll_id FROM counter_responses WHERE error IS NOT NULL
), checked AS (
  SELECT 'charts' AS feed, response_id, position, poll_id, item.id IS NULL AS incomplete, false AS malformed
  FROM ({{feed_items(chart_responses)}}) WHERE position <= 50
  UNION ALL
  SELECT 'videos', response_id, position, poll_id,
         item.id IS NULL OR item.snippet.publishedAt IS NULL OR item.snippet.channelId IS NULL
         OR item.snippet.title IS NULL OR item.snippet.description IS NULL OR item.snippet.channelTitle IS NULL
         OR item.snippet.thumbnails IS NULL OR item.snippet.categoryId IS NULL
         OR item.snippet.liveBroadcastContent IS NULL OR item.contentDetails.duration IS NULL
         OR item.contentDetails.definition IS NULL OR item.contentDetails.caption IS NULL
         OR item.contentDetails.licensedContent IS NULL OR item.status.license IS NULL
         OR item.status.embeddable IS NULL OR item.statistics IS NULL,
         {{bad_counter(item.statistics.favoriteCount)}}
  FROM ({{feed_items(video_responses)}})
  UNION ALL
  SELECT 'channels', response_id, position, poll_id,
         item.id IS NULL OR item.statistics IS NULL OR item.snippet IS NULL,
         {{bad_counter(item.statistics.subscriberCount)}} OR {{bad_counter(item.statistics.videoCount)}}
  FROM ({{feed_items(channel_responses)}})
  UNION ALL
  SELECT 'comments', response_id, position, poll_id, item.snippet.topLevelComment.snippet.textOriginal IS NULL, false
  FROM ({{feed_items(comment_responses)}}) WHERE position <= 20
  UNION ALL
  SELECT 'counters', response_id, position, poll_id, item.id IS NULL OR item.statistics IS NULL,
         {{bad_counter(item.statistics.viewCount)}} OR {{bad_counter(item.statistics.likeCount)}}
         OR {{bad_counter(item.statistics.commentCount)}}
  FROM ({{feed_items(counter_responses)}})
)
SELECT feed, response_id, 0 AS position, poll_id, 'failed' AS reason, feed IN ('channels', 'counters') AS fatal
FROM failures
UNION ALL
SELECT feed, response_id, position, poll_id, CASE WHEN incomplete THEN 'missing_field' ELSE 'bad_counter' END,
       feed IN ('videos', 'channels', 'counters')
FROM checked WHERE incomplete OR malformed
