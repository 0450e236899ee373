SELECT channel_id, channel_name, subscriber_count, total_video_count, total_channel_views, country,
       CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views, avg(view_count::DOUBLE) AS avg_views,
       avg(engagement_rate::DOUBLE) AS avg_engagement_rate, count(*) AS videos_count
FROM videos_cleaned
WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL AND subscriber_count IS NOT NULL
  AND total_video_count IS NOT NULL AND total_channel_views IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
