SELECT *, length(title) AS title_length, len({{word_list(tags)}}) AS tag_count
FROM (
  SELECT video_id,
         {{cleaned(title)}} AS title,
         {{cleaned(description)}} AS description,
         {{cleaned(tags)}} AS tags,
         {{cleaned(channel_keywords)}} AS channel_keywords,
         {{cleaned(topic_categories)}} AS topic_categories
  FROM videos
)
