WITH weekly AS (
  SELECT week_start, term, count(DISTINCT video_id) AS video_count
  FROM (SELECT video_id, CAST(date_trunc('week', published_at) AS DATE) AS week_start,
               unnest({{word_list(title)}}) AS term
        FROM ({{clean_video_text}}) JOIN ({{video_timing}}) USING (video_id)
        WHERE published_at IS NOT NULL)
  GROUP BY week_start, term
), compared AS (
  SELECT w.*, coalesce(p.video_count, 0) AS previous_count, (w.video_count + 1) / (previous_count + 1) AS growth
  FROM weekly w LEFT JOIN weekly p ON p.term = w.term AND p.week_start = w.week_start - 7
)
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, video_count DESC, term) AS INT)
         AS term_rank,
       term, video_count, previous_count, growth
FROM compared
WHERE video_count >= 3 AND video_count > previous_count
QUALIFY term_rank <= 20
