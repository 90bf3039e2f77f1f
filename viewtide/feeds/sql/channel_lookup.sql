SELECT poll_id, item.id AS channel_id, fetched_at,
       coalesce(try_cast(item.statistics.subscriberCount AS BIGINT), 0) AS subscriber_count,
       item.snippet.publishedAt AS channel_published_at, item.snippet.country AS channel_country,
       coalesce(try_cast(item.statistics.videoCount AS BIGINT), 0) AS channel_video_count,
       coalesce(item.brandingSettings.channel.keywords, '') AS channel_keywords,
       coalesce(array_to_string(item.topicDetails.topicCategories, '|'), '') AS channel_topic_categories
FROM ({{feed_items(channel_responses)}})
ANTI JOIN (SELECT * FROM ({{validate_responses}}) WHERE feed = 'channels') USING (response_id, position)
QUALIFY row_number() OVER (PARTITION BY poll_id, item.id ORDER BY response_id DESC, position DESC) = 1
