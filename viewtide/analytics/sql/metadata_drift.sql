WITH latest AS (
  SELECT DISTINCT ON (video_id) * FROM ({{flatten_video_details}})
  ORDER BY poll_id DESC, response_id DESC, position DESC
)
SELECT * FROM (
  SELECT video_id, unnest(['title', 'description', 'tags', 'category_id', 'duration', 'channel_title']) AS field,
         unnest([v.title, v.description, v.tags, v.category_id, v.duration, v.channel_title]) AS stored_value,
         unnest([l.title, l.description, l.tags, l.category_id, l.duration, l.channel_title]) AS latest_value,
         fetched_at AS seen_at
  FROM videos v JOIN latest l USING (video_id)
)
WHERE stored_value IS DISTINCT FROM latest_value
