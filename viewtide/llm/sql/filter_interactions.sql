WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
failures AS (
  SELECT doc_id, part,
         concat(if(len(words) < 200, 'A', ''),
                if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
                if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
  FROM texts),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INT AS step
  FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS r(step)
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
outcomes AS (
  SELECT part, filter_order, step, quality, toxic, failed = filter_order[step] AS alone,
         contains(failed, filter_order[step]) AS fails,
         translate(failed, left(filter_order, step - 1), '') <> failed AS gone
  FROM failures LEFT JOIN labels USING (doc_id), steps),
figures AS (
  SELECT part, filter_order, step,
         count(*) FILTER (NOT fails AND NOT gone) AS kept, count(*) FILTER (fails AND NOT gone) AS removed,
         count(*) FILTER (fails AND gone) AS redundant, count(*) FILTER (alone) AS unique_fails,
         count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
         count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
  FROM outcomes GROUP BY ALL)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM figures
