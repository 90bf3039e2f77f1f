WITH stored AS (
  SELECT channel_id, subscriber_count, channel_published_at, channel_country, channel_video_count,
         channel_keywords, channel_topic_categories
  FROM videos
  WHERE channel_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY channel_id
                             ORDER BY {{utc_instant(added_at)}} DESC NULLS LAST, video_id DESC) = 1
), polled AS (
  SELECT * FROM ({{channel_lookup}}) QUALIFY poll_id = max(poll_id) OVER (PARTITION BY channel_id)
)
SELECT * EXCLUDE (poll_id, fetched_at), poll_id AS last_poll_id,
       CASE WHEN channel_id IN (SELECT channel_id FROM stored) THEN 'updated' ELSE 'inserted' END AS action
FROM polled
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM stored ANTI JOIN polled USING (channel_id)
