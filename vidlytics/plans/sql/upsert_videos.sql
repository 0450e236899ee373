WITH b AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY seq DESC) AS rn FROM video_batch) WHERE rn = 1)
SELECT video_id, title, channel_id, category, published_at, upload_hour, upload_day, view_count, like_count, comment_count, duration_seconds, tags, tag_count, title_length, title_word_count, engagement_rate, like_to_view_ratio, comment_to_view_ratio, collected_at
FROM videos WHERE video_id NOT IN (SELECT video_id FROM b)
UNION ALL
SELECT video_id, title, channel_id, category, published_at, upload_hour, upload_day, view_count, like_count, comment_count, duration_seconds, tags, tag_count, title_length, title_word_count, CAST(engagement_rate AS DECIMAL(10,4)), CAST(like_to_view_ratio AS DECIMAL(10,4)),
       CAST(comment_to_view_ratio AS DECIMAL(10,4)), collected_at FROM b
