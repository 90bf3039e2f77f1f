-- The catalogue rows that the master export yields. added_at depends on the run and is left null.
SELECT video_id, {{cell_text(video_published_at)}} AS published_at, {{cell_text(channel_id)}} AS channel_id,
       {{cell_text(title)}} AS title, '' AS description, {{cell_text(channel_title)}} AS channel_title,
       {{cell_number(subscriber_count)}} AS subscriber_count,
       NULL::VARCHAR AS channel_published_at, NULL::VARCHAR AS channel_country, 0::BIGINT AS channel_video_count,
       '' AS channel_keywords, '' AS channel_topic_categories, 0::DOUBLE AS avg_comment_sentiment,
       0::DOUBLE AS comment_sentiment_std, 0::DOUBLE AS avg_top_comment_replies, '' AS thumbnail_url,
       {{cell_text(tags)}} AS tags, {{cell_text(category_id)}} AS category_id, '' AS topic_categories,
       'youtube' AS license, 'none' AS live_broadcast_content, NULL::VARCHAR AS default_language,
       NULL::VARCHAR AS default_audio_language, true AS is_embeddable, false AS made_for_kids,
       0::BIGINT AS favorite_count, {{cell_text(duration_seconds)}} AS duration, 'hd' AS definition,
       'false' AS caption, false AS licensed_content, NULL::VARCHAR AS added_at
FROM legacy_master
WHERE {{cell_text(video_id)}} IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY video_id)
