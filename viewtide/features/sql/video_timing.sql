SELECT video_id, published_at, channel_published_at,
       CAST(floor((epoch_us(published_at) - epoch_us(channel_published_at)) / 86400000000) AS BIGINT)
         AS channel_age_days,
       coalesce(CASE
         WHEN regexp_matches(duration, '^PT(?s:.*)[1-9]\d{19,}[HMS]') THEN 0
         WHEN starts_with(duration, 'PT') THEN try_cast(list_sum([
           CAST(part[:-2] AS HUGEINT) * CASE part[-1] WHEN 'H' THEN 3600 WHEN 'M' THEN 60 ELSE 1 END
           FOR part IN regexp_extract_all(duration, '\d+[HMS]')]) AS BIGINT)
         WHEN regexp_full_match(duration, ' *[+-]?\d+(\.\d*)? *')
           THEN try_cast(split_part(duration, '.', 1) AS BIGINT)
         WHEN regexp_full_match(duration, ' *[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+ *')
           THEN try_cast(trunc(try_cast(duration AS DOUBLE)) AS BIGINT)
       END, 0) AS duration_seconds
FROM (
  SELECT video_id, duration,
         {{utc_instant(published_at)}} AS published_at,
         {{utc_instant(channel_published_at)}} AS channel_published_at
  FROM videos
)
