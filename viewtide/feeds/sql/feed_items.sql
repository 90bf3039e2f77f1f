-- One row per item of the distinct successful responses of a feed.
SELECT * EXCLUDE (items, error) REPLACE (timezone('UTC', fetched_at) AS fetched_at),
       unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INT) AS position
FROM (SELECT DISTINCT ON (response_id) * FROM $value WHERE error IS NULL)
