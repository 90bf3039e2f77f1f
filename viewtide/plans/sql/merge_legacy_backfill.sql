WITH listed AS ({{legacy_videos}}), daily AS ({{legacy_snapshots}})
SELECT ids.video_id,
       CASE WHEN ids.video_id IN (SELECT video_id FROM videos) THEN 'kept'
            WHEN ids.video_id IN (SELECT video_id FROM listed) THEN 'inserted' ELSE 'absent' END AS video_action,
       count(inserted.line_no) AS snapshots_inserted,
       count(daily.line_no) - count(inserted.line_no) AS snapshots_skipped
FROM (SELECT video_id FROM listed UNION SELECT video_id FROM daily WHERE video_id IS NOT NULL) ids
LEFT JOIN daily ON daily.video_id = ids.video_id
LEFT JOIN ({{absent_legacy_snapshots}}) inserted ON inserted.line_no = daily.line_no
GROUP BY ids.video_id
