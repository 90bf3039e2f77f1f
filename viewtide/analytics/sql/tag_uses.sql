-- One row per video and distinct tag.
SELECT DISTINCT video_id, lower(trim(piece, ' ')) AS tag
FROM (SELECT video_id, unnest(string_split(tags, '|')) AS piece FROM videos)
WHERE tag <> ''
