SELECT * FROM video_statistics s WHERE NOT EXISTS (SELECT 1 FROM videos v WHERE v.video_id = s.video_id)
