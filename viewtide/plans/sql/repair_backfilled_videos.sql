SELECT v.video_id, d.video_id IS NOT NULL AS details_found, c.channel_id IS NOT NULL AS channel_found,
       if(details_found, d.description, v.description) AS description,
       if(details_found, d.thumbnail_url, v.thumbnail_url) AS thumbnail_url,
       if(details_found, d.topic_categories, v.topic_categories) AS topic_categories,
       if(details_found, d.license, v.license) AS license,
       if(details_found, d.live_broadcast_content, v.live_broadcast_content) AS live_broadcast_content,
       if(details_found, d.default_language, v.default_language) AS default_language,
       if(details_found, d.default_audio_language, v.default_audio_language) AS default_audio_language,
       if(details_found, d.is_embeddable, v.is_embeddable) AS is_embeddable,
       if(details_found, d.made_for_kids, v.made_for_kids) AS made_for_kids,
       if(details_found, d.favorite_count, v.favorite_count) AS favorite_count,
       if(details_found, d.definition, v.definition) AS definition,
       if(details_found, d.caption, v.caption) AS caption,
       if(details_found, d.licensed_content, v.licensed_content) AS licensed_content,
       if(channel_found, c.channel_published_at, v.channel_published_at) AS channel_published_at,
       if(channel_found, c.channel_country, v.channel_country) AS channel_country,
       if(channel_found, c.channel_video_count, v.channel_video_count) AS channel_video_count,
       if(channel_found, c.channel_keywords, v.channel_keywords) AS channel_keywords,
       if(channel_found, c.channel_topic_categories, v.channel_topic_categories) AS channel_topic_categories
FROM videos v
LEFT JOIN (SELECT DISTINCT ON (video_id) * FROM ({{flatten_video_details}}) ORDER BY poll_id, response_id, position) d
  ON d.video_id = v.video_id
LEFT JOIN (SELECT DISTINCT ON (channel_id) * FROM ({{channel_lookup}}) ORDER BY poll_id) c
  ON c.channel_id = v.channel_id
WHERE v.thumbnail_url = ''
