SELECT video_id, title || ' ' || tags AS record
FROM ({{clean_video_text}})
WHERE video_id IN (SELECT video_id FROM ({{aged_snapshots}}))
