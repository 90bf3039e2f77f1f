WITH comments AS (
  SELECT response_id, position, video_id, item.snippet.topLevelComment.snippet.textOriginal AS body
  FROM ({{feed_items(comment_responses)}})
  WHERE position <= 20 AND body IS NOT NULL
), token_lists AS (
  SELECT *, [regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') FOR piece IN {{word_list(body)}}
             IF NOT regexp_full_match(piece, '[[:punct:]]+')] AS spellings
  FROM comments
), tokens AS (
  SELECT t.*, kind, valence,
         CASE WHEN kind = 'booster' THEN valence ELSE 0 END AS boost,
         CASE WHEN kind = 'negator' THEN -0.74e0 ELSE 1 END AS flip
  FROM (SELECT response_id, position, regexp_matches(body, '[a-z]') AS has_lower_case,
               unnest(spellings) AS spelling, generate_subscripts(spellings, 1) AS i
        FROM token_lists) t
  LEFT JOIN sentiment_lexicon ON token = lower(spelling)
), strengths AS (
  SELECT response_id, position, i, kind,
         (valence + sign(valence) * (
            CASE WHEN has_lower_case AND regexp_full_match(spelling, '[^a-z]*[A-Z][^a-z]*') THEN 0.733e0 ELSE 0 END
            + lag(boost, 1, 0) OVER w + 0.95 * lag(boost, 2, 0) OVER w + 0.9 * lag(boost, 3, 0) OVER w))
         * (lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w)
         * (1 + 0.5 * coalesce(sign(
              i - min(i) FILTER (lower(spelling) = 'but') OVER (PARTITION BY response_id, position)), 0)) AS strength
  FROM tokens
  WINDOW w AS (PARTITION BY response_id, position ORDER BY i)
), sums AS (
  SELECT response_id, position, round(sum(strength ORDER BY i), 6) AS total
  FROM strengths WHERE kind = 'word' GROUP BY ALL
)
SELECT response_id, position, video_id, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS score
FROM (SELECT *, total + sign(total) * 0.292 * least(4, len(regexp_extract_all(body, '!'))) AS s
      FROM comments LEFT JOIN sums USING (response_id, position))
