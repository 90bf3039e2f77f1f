WITH lowered AS (
  SELECT coalesce(lang, 'und') AS lang, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents),
pieces AS (
  SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(body, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
  FROM lowered),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
uses AS (
  SELECT lang, piece, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM (SELECT *, row_number() OVER () AS piece FROM pieces)),
windows AS (
  SELECT lang, word, ' ' || lead(word) OVER along AS b, ' ' || lead(word, 2) OVER along AS c,
         ' ' || lead(word, 3) OVER along AS d, ' ' || lead(word, 4) OVER along AS e
  FROM uses WINDOW along AS (PARTITION BY piece ORDER BY place)),
phrases AS (
  SELECT lang, unnest([word, word || b, word || b || c, word || b || c || d, word || b || c || d || e]) AS phrase
  FROM windows),
counts AS MATERIALIZED (
  SELECT lang, string_split(phrase, ' ') AS words, count(phrase) AS f FROM phrases GROUP BY lang, phrase HAVING f >= 100),
contained AS (
  SELECT lang, words[i : j] AS words, max(f) AS longer
  FROM counts, range(1, 6) AS firsts(i), range(1, 6) AS lasts(j)
  WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY ALL),
halves AS MATERIALIZED (
  SELECT *, words[1 : k] AS first, words[k + 1 :] AS rest FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts)),
cuts AS (
  SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r, n,
         ((1000 * c.f::HUGEINT * n) // (head.f::HUGEINT * tail.f))::BIGINT AS score
  FROM halves c JOIN totals USING (lang)
  JOIN counts head ON head.lang = c.lang AND head.words = c.first
  JOIN counts tail ON tail.lang = c.lang AND tail.words = c.rest
  LEFT JOIN contained ON contained.lang = c.lang AND contained.words = c.words
  WHERE coalesce(longer, 0) < c.f
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM cuts QUALIFY rank <= 2000
