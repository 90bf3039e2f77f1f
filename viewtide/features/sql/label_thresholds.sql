WITH population AS (
  SELECT max(view_count) OVER (PARTITION BY video_id) AS peak FROM ({{aged_snapshots}})
), sorted AS (
  SELECT list(peak ORDER BY peak) AS peaks, count(*) AS n FROM population WHERE peak IS NOT NULL
), neighbours AS (
  SELECT p, n, peaks[(n - 1) * p // 100 + 1] AS below, coalesce(peaks[(n - 1) * p // 100 + 2], below) AS above
  FROM (SELECT unnest([0, 50, 75, 90, 100]) AS p, * FROM sorted WHERE n > 0)
)
SELECT p AS "percent", below + (above - below) * ((n - 1) * p % 100 / 100) AS edge, n AS row_count
FROM neighbours
