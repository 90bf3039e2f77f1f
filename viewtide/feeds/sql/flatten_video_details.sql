SELECT response_id, position, poll_id, fetched_at, item.id AS video_id,
       item.snippet.publishedAt AS published_at, item.snippet.channelId AS channel_id,
       item.snippet.title AS title, item.snippet.description AS description,
       item.snippet.channelTitle AS channel_title, item.snippet.thumbnails.high.url AS thumbnail_url,
       coalesce(array_to_string(item.snippet.tags, '|'), '') AS tags, item.snippet.categoryId AS category_id,
       coalesce(array_to_string(item.topicDetails.topicCategories, '|'), '') AS topic_categories,
       item.status.license AS license, item.snippet.liveBroadcastContent AS live_broadcast_content,
       item.snippet.defaultLanguage AS default_language, item.snippet.defaultAudioLanguage AS default_audio_language,
       item.status.embeddable AS is_embeddable, coalesce(item.status.madeForKids, false) AS made_for_kids,
       coalesce(try_cast(item.statistics.favoriteCount AS BIGINT), 0) AS favorite_count,
       item.contentDetails.duration AS duration, item.contentDetails.definition AS definition,
       item.contentDetails.caption AS caption, item.contentDetails.licensedContent AS licensed_content
FROM ({{feed_items(video_responses)}})
ANTI JOIN (SELECT * FROM ({{validate_responses}}) WHERE feed = 'videos') USING (response_id, position)
