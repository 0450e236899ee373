SELECT category,
  count(*) FILTER (WHERE performance_tier = 'Viral') AS viral_videos,
  count(*) FILTER (WHERE performance_tier = 'High') AS high_videos,
  count(*) FILTER (WHERE performance_tier = 'Medium') AS medium_videos,
  count(*) FILTER (WHERE performance_tier = 'Low') AS low_videos,
  count(*) AS total_videos
FROM videos_cleaned GROUP BY category
