WITH lines AS MATERIALIZED (
  SELECT line_id, feed,
         CASE WHEN feed IN ('charts', 'videos', 'channels', 'comments', 'counters') AND json_valid(raw_line)
              THEN CAST(raw_line AS JSON) END AS doc
  FROM landing_lines
), responses AS MATERIALIZED (
  SELECT *, doc->>'fetched_at' AS time_text,
         CASE WHEN json_type(doc, '$.poll_id') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(doc->>'poll_id' AS BIGINT) END AS poll_id,
         CASE WHEN poll_id IS NULL THEN 'corrupt'
              WHEN (doc->>'error') IS NOT NULL THEN 'failed' ELSE 'ok' END AS status,
         CASE WHEN status = 'ok' THEN json_extract(doc, '$.items[*]') END AS items
  FROM lines
), items AS (
  SELECT line_id, unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INT) AS place FROM responses
)
SELECT line_id, coalesce(place, 0) AS position, feed, status, poll_id,
       CASE WHEN status <> 'corrupt' THEN {{utc_instant(time_text)}} END AS fetched_at,
       CASE WHEN place IS NULL THEN NULL WHEN feed = 'comments' THEN doc->>'video_id' ELSE item->>'id' END AS item_id,
       CASE WHEN place IS NULL THEN NULL
            WHEN feed = 'charts' THEN doc->>'region'
            WHEN feed = 'videos' THEN item->>'$.snippet.title'
            WHEN feed = 'channels' THEN item->>'$.statistics.subscriberCount'
            WHEN feed = 'comments' THEN item->>'$.snippet.topLevelComment.snippet.textOriginal'
            ELSE item->>'$.statistics.viewCount' END AS item_value
FROM responses LEFT JOIN items USING (line_id)
