SELECT * FROM ({{column_inventory(videos)}}) UNION ALL SELECT * FROM ({{column_inventory(video_statistics)}})
