WITH tracked AS MATERIALIZED ({{discover_videos}}), wanted AS (
  SELECT unnest(['videos', 'comments']) AS feed, video_id AS id FROM tracked WHERE state = 'new'
  UNION SELECT 'channels', channel_id FROM ({{flatten_video_details}}) JOIN tracked USING (video_id) WHERE state = 'new'
  UNION SELECT 'counters', video_id FROM tracked
)
SELECT feed,
       (row_number() OVER (PARTITION BY feed ORDER BY md5(id)) - 1) // if(feed = 'comments', 1, 50) + 1 AS request_no,
       id
FROM wanted
