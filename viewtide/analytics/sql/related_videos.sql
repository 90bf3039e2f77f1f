WITH uses AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY video_id) AS n FROM ({{tag_uses}})), pairs AS (
  SELECT a.video_id, b.video_id AS related_id, CAST(count(*) AS INT) AS shared_tags,
         count(*) / (a.n + b.n - count(*)) AS similarity
  FROM uses a JOIN uses b ON a.tag = b.tag AND a.video_id <> b.video_id
  GROUP BY a.video_id, b.video_id, a.n, b.n
)
SELECT video_id,
       CAST(row_number() OVER (PARTITION BY video_id ORDER BY similarity DESC, shared_tags DESC, related_id) AS INT)
         AS peer_rank,
       related_id, shared_tags, similarity
FROM pairs
WHERE shared_tags >= 3 AND similarity >= 0.5
QUALIFY peer_rank <= 5
