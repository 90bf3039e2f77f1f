SELECT video_id, count(*) AS export_rows, min(line_no) AS first_line_no,
       first({{cell_text(m.title)}} ORDER BY line_no) AS export_title, v.title AS stored_title,
       (SELECT count(*) FROM videos) AS videos_after, (SELECT count(*) FROM video_statistics) AS snapshots_after
FROM legacy_master m JOIN videos v USING (video_id)
WHERE {{cell_text(video_id)}} IS NOT NULL
GROUP BY video_id, v.title
