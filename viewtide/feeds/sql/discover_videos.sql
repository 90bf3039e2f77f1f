SELECT video_id,
       CASE WHEN count(v.video_id) = 0 THEN 'new' WHEN count(poll_id) = 0 THEN 'known_idle'
            ELSE 'known_trending' END AS state,
       count(DISTINCT poll_id) AS poll_count, count(DISTINCT region) AS region_count, min(poll_id) AS first_poll_id
FROM ({{chart_entries}}) e FULL JOIN videos v USING (video_id)
GROUP BY 1
