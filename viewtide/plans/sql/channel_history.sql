WITH compared AS (
  SELECT *, (subscriber_count, channel_country, channel_keywords) IS DISTINCT FROM
            lag((subscriber_count, channel_country, channel_keywords))
              OVER (PARTITION BY channel_id ORDER BY poll_id) AS changed
  FROM ({{channel_lookup}})
), versions AS (
  SELECT channel_id, version, subscriber_count, channel_country, channel_keywords,
         first(fetched_at ORDER BY poll_id) AS valid_from, count(*) AS poll_count
  FROM (SELECT *, CAST(count(*) FILTER (changed) OVER (PARTITION BY channel_id ORDER BY poll_id) AS INT) AS version
        FROM compared)
  GROUP BY ALL
)
SELECT * EXCLUDE (poll_count), lead(valid_from) OVER w AS valid_to, poll_count,
       subscriber_count - lag(subscriber_count) OVER w AS subscriber_change
FROM versions
WINDOW w AS (PARTITION BY channel_id ORDER BY version)
