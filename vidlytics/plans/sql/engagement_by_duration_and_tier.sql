SELECT duration_category, performance_tier, count(*) AS video_count,
  sum(engagement_rate)::DOUBLE / count(engagement_rate) AS avg_engagement_rate,
  sum(view_count)::DOUBLE / count(view_count) AS avg_views
FROM videos_cleaned
GROUP BY duration_category, performance_tier
