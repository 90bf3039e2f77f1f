WITH uses AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM ({{tag_uses}}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS both_count, a.n AS a_count, b.n AS b_count,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT video_id) FROM uses) / (a.n * b.n) AS lift
FROM uses a JOIN uses b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 3
