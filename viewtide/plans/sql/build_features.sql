SELECT v.* REPLACE (
         t.published_at AS published_at, t.channel_published_at AS channel_published_at,
         c.title AS title, c.description AS description, c.tags AS tags,
         c.channel_keywords AS channel_keywords, c.topic_categories AS topic_categories,
         if(NOT isnan(v.avg_comment_sentiment), v.avg_comment_sentiment, 0) AS avg_comment_sentiment,
         if(NOT isnan(v.comment_sentiment_std), v.comment_sentiment_std, 0) AS comment_sentiment_std,
         if(NOT isnan(v.avg_top_comment_replies), v.avg_top_comment_replies, 0) AS avg_top_comment_replies,
         coalesce(v.favorite_count, 0) AS favorite_count,
         coalesce(v.channel_video_count, 0) AS channel_video_count),
       s.fetched_at AS fetch_timestamp, s.view_count, s.like_count, s.comment_count,
       t.duration_seconds, s.days_since_published, t.channel_age_days, s.views_per_day,
       c.title_length, c.tag_count, l.peak_view_count, l.will_trend, l.days_to_peak, l.performance_bucket
FROM videos v
JOIN ({{aged_snapshots}}) s USING (video_id)
JOIN ({{video_timing}}) t USING (video_id)
JOIN ({{clean_video_text}}) c USING (video_id)
JOIN ({{video_labels}}) l USING (video_id)
