WITH RECURSIVE links AS MATERIALIZED (
  SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS other FROM ({{tag_pairs}}) WHERE jaccard >= 0.4
), reachable(tag, other) AS (
  SELECT tag, tag FROM links
  UNION
  SELECT r.tag, l.other FROM reachable r JOIN links l ON l.tag = r.other
), members AS (
  SELECT tag, min(other) AS community FROM reachable GROUP BY tag
)
SELECT tag, community, tag_count, video_count
FROM members JOIN (
  SELECT community, count(DISTINCT tag) AS tag_count, count(DISTINCT video_id) AS video_count
  FROM members JOIN ({{tag_uses}}) USING (tag)
  GROUP BY community
) USING (community)
