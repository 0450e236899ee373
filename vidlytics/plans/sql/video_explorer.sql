SELECT video_id, title, channel_name, category, view_count, engagement_rate, performance_tier
FROM videos_cleaned
WHERE regexp_matches(title, '(?i)boss|raid') AND category IN ('Gaming', 'Tech')
  AND performance_tier IN ('Viral', 'High', 'Medium') AND coalesce(upload_hour, 0) BETWEEN 6 AND 22
  AND view_count >= 1000
