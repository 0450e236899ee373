SELECT category, video_id, title, channel_name, engagement_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY engagement_rate DESC NULLS LAST, video_id) AS rn
  FROM videos_cleaned) t
WHERE rn <= 10
