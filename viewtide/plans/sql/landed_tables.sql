-- Entries for a WITH clause that give the names of the feed tables to the responses in landing_lines.
raw_documents AS MATERIALIZED (
  SELECT min(line_id) AS response_id, feed, CASE WHEN json_valid(raw_line) THEN CAST(raw_line AS JSON) END AS doc
  FROM landing_lines GROUP BY feed, raw_line
), raw_fields AS (
  SELECT *, doc->>'fetched_at' AS time_text, doc->>'error' AS error,
         CASE WHEN json_type(doc, '$.poll_id') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(doc->>'poll_id' AS BIGINT) END AS poll_id
  FROM raw_documents
), raw_responses AS MATERIALIZED (
  SELECT * FROM (SELECT *, timezone('UTC', {{utc_instant(time_text)}}) AS fetched_at FROM raw_fields)
  WHERE poll_id IS NOT NULL AND fetched_at IS NOT NULL
), chart_responses AS MATERIALIZED (
  SELECT response_id, poll_id, fetched_at, doc->>'region' AS region, error,
         json_transform(doc->'items', '[{"id": "VARCHAR"}]') AS items
  FROM raw_responses WHERE feed = 'charts'
), video_responses AS MATERIALIZED (
  SELECT response_id, poll_id, fetched_at, error,
         json_transform(doc->'items', '[{"id": "VARCHAR", "snippet": {"publishedAt": "VARCHAR", "channelId":
           "VARCHAR", "title": "VARCHAR", "description": "VARCHAR", "channelTitle": "VARCHAR", "thumbnails": {"high":
           {"url": "VARCHAR"}}, "tags": ["VARCHAR"], "categoryId": "VARCHAR", "liveBroadcastContent": "VARCHAR",
           "defaultLanguage": "VARCHAR", "defaultAudioLanguage": "VARCHAR"}, "contentDetails": {"duration": "VARCHAR",
           "definition": "VARCHAR", "caption": "VARCHAR", "licensedContent": "BOOLEAN"}, "status": {"license":
           "VARCHAR", "embeddable": "BOOLEAN", "madeForKids": "BOOLEAN"}, "topicDetails": {"topicCategories":
           ["VARCHAR"]}, "statistics": {"favoriteCount": "VARCHAR"}}]') AS items
  FROM raw_responses WHERE feed = 'videos'
), channel_responses AS MATERIALIZED (
  SELECT response_id, poll_id, fetched_at, error,
         json_transform(doc->'items', '[{"id": "VARCHAR", "statistics": {"subscriberCount": "VARCHAR", "videoCount":
           "VARCHAR"}, "snippet": {"publishedAt": "VARCHAR", "country": "VARCHAR"}, "brandingSettings": {"channel":
           {"keywords": "VARCHAR"}}, "topicDetails": {"topicCategories": ["VARCHAR"]}}]') AS items
  FROM raw_responses WHERE feed = 'channels'
), comment_responses AS MATERIALIZED (
  SELECT response_id, poll_id, fetched_at, doc->>'video_id' AS video_id, error,
         json_transform(doc->'items', '[{"snippet": {"totalReplyCount": "BIGINT", "topLevelComment": {"snippet":
           {"textOriginal": "VARCHAR"}}}}]') AS items
  FROM raw_responses WHERE feed = 'comments'
), counter_responses AS MATERIALIZED (
  SELECT response_id, poll_id, fetched_at, error,
         json_transform(doc->'items', '[{"id": "VARCHAR", "statistics": {"viewCount": "VARCHAR", "likeCount":
           "VARCHAR", "commentCount": "VARCHAR"}}]') AS items
  FROM raw_responses WHERE feed = 'counters'
), poll_markers AS (SELECT DISTINCT poll_id FROM counter_responses)
