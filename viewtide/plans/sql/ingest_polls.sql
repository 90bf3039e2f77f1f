WITH details AS (
  SELECT * FROM ({{flatten_video_details}})
  SEMI JOIN ({{applied_polls}}) USING (poll_id)
  SEMI JOIN ({{chart_entries}}) USING (poll_id, video_id)
  ANTI JOIN videos USING (video_id)
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY poll_id, response_id, position) = 1
), metrics AS (
  SELECT * FROM ({{comment_metrics}})
  QUALIFY response_id = max(response_id) OVER (PARTITION BY poll_id, video_id)
)
SELECT video_id, published_at, channel_id, title, description, channel_title,
       coalesce(subscriber_count, 0) AS subscriber_count, channel_published_at, channel_country,
       coalesce(channel_video_count, 0) AS channel_video_count, channel_keywords, channel_topic_categories,
       coalesce(avg_comment_sentiment, 0) AS avg_comment_sentiment,
       coalesce(comment_sentiment_std, 0) AS comment_sentiment_std,
       coalesce(avg_top_comment_replies, 0) AS avg_top_comment_replies,
       thumbnail_url, tags, category_id, topic_categories, license, live_broadcast_content, default_language,
       default_audio_language, is_embeddable, made_for_kids, favorite_count, duration, definition, caption,
       licensed_content, strftime(details.fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS added_at, poll_id
FROM details
LEFT JOIN ({{channel_lookup}}) USING (poll_id, channel_id)
LEFT JOIN metrics USING (poll_id, video_id)
